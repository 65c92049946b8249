"""Shared DuckDB SQL fragments that define invoice lines, sales and parsed CSV records."""

RAW_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
CLEAN_COLUMNS = (
    "invoice_no, stock_code, description, quantity, ts AS invoice_timestamp, unit_price, "
    "customer_id, country, amount::DOUBLE AS total_price"
)
REVENUE = "coalesce(sum(amount), 0)::DOUBLE"
PENCE = "coalesce(sum(amount) * 100, 0)::HUGEINT"
UNITS = "coalesce(sum(quantity), 0)::BIGINT"
ORDERS = "count(DISTINCT invoice_no)"
CUSTOMERS = "count(DISTINCT customer_id)"


def parse_timestamp_sql(expr: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND {expr} >= '0001'
         THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def row_number_sql(order_by: str, partition_clause: str = "") -> str:
    return (
        f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS position"
    )


def round_half_up_sql(hundredths: str, divisor: str) -> str:
    return f"coalesce((2 * ({hundredths})::HUGEINT + {divisor}) // nullif(2 * {divisor}, 0), 0) / 100"


def cleaning_ctes(source: str, prefix: str = "") -> str:
    """Build the ``lines`` and ``sales`` CTEs from a relation of raw lines, with an optional name prefix."""
    return f"""
{prefix}lines AS (
  SELECT * REPLACE (trim(invoice_no, ' ') AS invoice_no, trim(stock_code, ' ') AS stock_code,
                    trim(description, ' ') AS description, trim(country, ' ') AS country),
    {parse_timestamp_sql("invoice_date")} AS ts,
    ts::DATE AS sale_date,
    strftime(ts, '%Y-%m') AS year_month,
    starts_with(trim(invoice_no, ' '), 'C') AS is_cancellation,
    round(quantity * unit_price::DECIMAL(28, 4), 2) AS amount,
    coalesce(NOT is_cancellation AND quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL,
             false) AS is_sale
  FROM {source}),
{prefix}sales AS (SELECT * FROM {prefix}lines WHERE is_sale)"""


def parsed_records_cte(source: str) -> str:
    """Build the ``parsed`` CTE, which adds a field list ``f`` and typed columns parsed from ``raw_text``."""
    return rf"""
split AS (
  SELECT *, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
             FOR x IN regexp_extract_all(raw_text || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS f
  FROM {source}),
parsed AS (
  SELECT *, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
    CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS INT) END AS quantity,
    f[5] AS invoice_date,
    CASE WHEN regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(f[6] AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(f[7], '[+-]?\d+') THEN try_cast(f[7] AS BIGINT) END AS customer_id,
    f[8] AS country
  FROM split)"""


def median_prices_cte(source: str) -> str:
    """Build the ``medians`` CTE with each stock code's exact median price as a decimal."""
    return f"""
medians AS (
  SELECT stock_code, (p[(len(p) + 1) // 2] + p[len(p) // 2 + 1]) * 0.5 AS median_price
  FROM (SELECT stock_code, list_sort(list(unit_price::DECIMAL(24, 8))) AS p
        FROM {source} GROUP BY ALL))"""


HISTORY = cleaning_ctes("invoice_lines")
DELIVERIES = cleaning_ctes("feed_lines")
UNIQUE_FEED = cleaning_ctes("(SELECT DISTINCT * FROM feed_lines)")
EXPORT = parsed_records_cte("(FROM export_lines WHERE line_no > 1 AND raw_text <> '')")

# Union of the history and the deduplicated feed lines whose invoice is not already in the history.
HISTORY_AND_FEED = cleaning_ctes(
    f"""(
  SELECT {RAW_COLUMNS} FROM invoice_lines
  UNION ALL
  SELECT {RAW_COLUMNS} FROM (SELECT DISTINCT * FROM feed_lines) sent
  WHERE NOT EXISTS (FROM invoice_lines WHERE trim(invoice_no, ' ') = trim(sent.invoice_no, ' ')))"""
)
