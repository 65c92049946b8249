"""Invoice line schema and business constants."""

from pyspark.sql.types import StructType

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
CANCELLATION_PREFIX = "C"
HOME_MARKET = "United Kingdom"

# The eight raw columns and their data types, in CSV column order.
LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())

Schema = StructType | str


def heading(column: str) -> str:
    """Convert a column name to its CSV header, e.g. ``stock_code`` to ``StockCode``."""
    return "".join(
        "ID" if word == "id" else word.capitalize() for word in column.split("_")
    )


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
