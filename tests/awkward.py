"""Small edge-case source tables with ties, nulls, blanks, duplicates and boundary values.

All data is synthetic, including the deliberately malformed CSV text.
"""

import csv
import io
import random
from datetime import datetime, timedelta

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

_EDGE_CASE_VALUES = {
    "invoice_no": [None, "", "  ", "C", "c7", " C8", "\tC9", "A1", " 3 "],
    "stock_code": [None, "", " ", "a", " A", "007", "É", "\U0001f381", "Ａ"],
    "description": [
        None,
        "",
        "  ",
        'TRAY 7", BLUE',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nline",
        "#1 seller",
        "tab\tand nbsp wide ",
        "crème " * 12,
        '"',
    ],
    "quantity": [None, 0, -1, -12, 2**31 - 1, -(2**31)],
    "invoice_date": [
        None,
        "",
        "to follow",
        "2024-02-30 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "0000-00-00 00:00:00",
        " 2024-01-05 10:00:00",
        "2024-1-5 10:00:00",
        "2024-01-05T10:00:00",
        "2024-02-29 23:59:59",
    ],
    "unit_price": [None, 0.0, -2.5, 0.001, 0.125, 1.005, 0.11, 0.55, 2.75, 250.0],
    "customer_id": [None, None, 0, -4, 2**40],
    "country": [
        None,
        "",
        " ",
        " France",
        "UNITED KINGDOM",
        "United Kingdom\t",
        "Korvath, Republic of",
    ],
}
_MALFORMED_FIELDS = [
    "6.0",
    "dozen",
    "£2.5",
    "2,5",
    " 6",
    "+6",
    "99999999999999999999",
    "NaN",
    "2.5d",
    "٣",
]
# Gaps exactly at, and one second past, the time thresholds used by the jobs.
_TIME_GAPS_SECONDS = [
    0,
    0,
    1,
    1800,
    1801,
    3600,
    86_400,
    86_401,
    7 * 86_400,
    7 * 86_400 + 1,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    history = _generate_lines(rng, range(260))
    redelivered = [
        row for row in history if row["invoice_no"] in {"11", "12", "13", "14"}
    ]
    files = [_records(rng, range(n * 6, n * 6 + 8)) for n in range(8)]
    return {
        "invoice_lines": history,
        "feed_lines": _feed(
            rng, redelivered[1:] + _generate_lines(rng, range(250, 400))
        ),
        "export_lines": [
            (n * 1000 + line_no, f"export_{n}.csv", line_no, text)
            for n, records in enumerate([*files, []])
            for line_no, text in enumerate([HEADER, *records], 1)
        ],
        "drop_files": _make_drop_file_rows(files),
        "workbook_rows": [
            _make_workbook_row(rng, n, row) for n, row in enumerate(history[:400])
        ],
    }


def _generate_lines(rng: random.Random, order_numbers: range) -> list[dict]:
    lines = []
    for order_no in order_numbers:
        is_cancelled = rng.random() < 0.15
        start = datetime(2023, 11, 30, 23, 30) + timedelta(
            rng.choice([0, 1, 31, 32, 95, 366, 397])
        )
        order = {
            "invoice_no": f"C{order_no}" if is_cancelled else str(order_no),
            "invoice_date": str(
                start + timedelta(seconds=rng.choice(_TIME_GAPS_SECONDS))
            ),
            "customer_id": rng.choice([1, 1, 1, 1, 1, *range(2, 14)]),
            "country": rng.choice(
                ["United Kingdom"] * 4 + ["France", "Spain", "Ørnavik", "Zed"]
            ),
        }
        stock_codes = rng.choice(["ABCD", "ABCD", "DEFG", "HIJ", "KLMNOPQRSTUV"])
        for code in rng.choices(stock_codes, k=rng.randint(1, 6)):
            line = order | {
                "stock_code": code,
                "description": f"ITEM {rng.choice([code] * 9 + [stock_codes[0]])}",
                "quantity": rng.choice([1, 2, 6]) * (-1 if is_cancelled else 1),
                "unit_price": rng.choice([0.55, 0.55, 1.1]),
            }
            line |= {
                name: rng.choice(values)
                for name, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.06
            }
            lines += [line] * rng.choice([1] * 9 + [3])
    return lines


def _feed(rng: random.Random, lines: list[dict]) -> list[dict]:
    feed = []
    for line_id, line in enumerate(lines):
        try:
            event_time = datetime.fromisoformat(line["invoice_date"])
        except (TypeError, ValueError):
            event_time = datetime(2024, 1, 1)
        delay = timedelta(
            seconds=rng.choice([-0.5, 60, 60, 86_400, 86_400.000001, 200_000])
        )
        delivery = line | {
            "line_id": line_id,
            "file_no": line_id // 3,
            "sent_at": event_time + delay,
        }
        feed += [delivery] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(feed)
    return feed


def _records(rng: random.Random, order_numbers: range) -> list[str]:
    records = []
    for line in _generate_lines(rng, order_numbers):
        fields = [line[name] for name in _EDGE_CASE_VALUES]
        if rng.random() < 0.2:
            fields[rng.choice([3, 5, 6])] = rng.choice(_MALFORMED_FIELDS)
        fields = [*fields, "extra"][: rng.choice([8] * 12 + [2, 7, 9])]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        records.append("".join(buffer.getvalue().splitlines()))
    return [*records[:3], "", HEADER, *records[3:]]


def _make_drop_file_rows(files: list[list[str]]) -> list[tuple]:
    texts = [
        ("\r\n" if n % 2 else "\n").join([HEADER, *records, ""])
        for n, records in enumerate(files)
    ]
    text_by_name = {f"batch_{n}.csv": text for n, text in enumerate(texts)} | {
        "_unfinished.csv": texts[0],
        "_cut.csv": f'{HEADER}\n1,A,"BROKEN',
        "sent again + 100%.csv": texts[0],
        "header_only.csv": f"{HEADER}\n",
        "header_only_again.csv": f"{HEADER}\n",
    }
    return [
        (n, name, datetime(2025, 3, 9 - n // 5), text_by_name[name])
        for n, name in enumerate(text_by_name)
    ]


def _make_workbook_row(rng: random.Random, row_id: int, line: dict) -> dict:
    timestamp = datetime(2024, 3, 31, 1, 30, 59, rng.choice([0, 999_999]))
    return line | {
        "row_id": row_id,
        "invoice_date": rng.choice([timestamp] * 9 + [None]),
        "customer_id": rng.choice(
            [1.0, 2.0, 17850.0, 12_345_678_901.0, 2.5, 2.0**63, 1e300, None]
        ),
    }
