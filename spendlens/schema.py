"""Column names and declared schemas. Types are never inferred from the data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spendlens.config import EXPORT_HEADERS

# Amounts are decimals so that sums do not depend on how rows are partitioned.
AMOUNT_TYPE = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(28, 4)
REPORTED_AMOUNT_TYPE = DecimalType(28, 2)

SOURCE_COLUMNS = tuple(EXPORT_HEADERS.values())
DATE_COLUMNS = ("published_date", "accepted_date")
WHOLE_NUMBER_COLUMNS = (
    "row_number",
    "supplier_ruc",
    "entity_ruc",
    "delivery_number",
    "delivery_quantity",
)
AMOUNT_COLUMNS = ("unit_price_pen", "subtotal_pen")
CODE_COLUMNS = ("framework_code", "order_id", "supplier_ubigeo", "part_number")
TYPED_COLUMNS = DATE_COLUMNS + WHOLE_NUMBER_COLUMNS + AMOUNT_COLUMNS
FREE_TEXT_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in TYPED_COLUMNS + CODE_COLUMNS
)

LINEAGE_COLUMNS = ("_source_file", "_extracted_at", "_pipeline_version")

# A batch is one extraction of one file.
BATCH_KEY = ("_extracted_at", "_source_file")

# Source file metadata captured at extraction: landing time and the columns missing from the header.
LANDED_AT = "_landed_at"
ABSENT_COLUMNS = "_absent_columns"

CALENDAR_COLUMNS = ("order_year", "order_month", "order_quarter", "order_ym")
FLAG_PREFIX = "flag_"
FLAG_COLUMNS = (
    "flag_zero_value",
    "flag_negative_value",
    "flag_future_date",
    "flag_missing_supplier",
    "flag_missing_entity",
)
FLAG_INPUTS = (
    "supplier_ruc",
    "supplier_name",
    "entity_ruc",
    "entity_name",
    "published_date",
    "subtotal_pen",
)
SPEC_COLUMNS = (
    "spec_processor",
    "spec_ram",
    "spec_storage",
    "spec_model",
    "spec_processor_brand",
    "spec_processor_sku",
)
FACT_COLUMNS = (*CALENDAR_COLUMNS, "value_tier", "is_cancelled", *FLAG_COLUMNS)
DERIVED_COLUMNS = (*FACT_COLUMNS, "product_category", *SPEC_COLUMNS)

# Data types of all non-string columns after cleaning.
COLUMN_TYPES = {
    **dict.fromkeys(DATE_COLUMNS, TimestampNTZType()),
    **dict.fromkeys(
        (*WHOLE_NUMBER_COLUMNS, "line_id", "line_no", "staged_id"), LongType()
    ),
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
    **dict.fromkeys(("order_year", "order_month", "order_quarter"), IntegerType()),
    **dict.fromkeys(("is_cancelled", *FLAG_COLUMNS), BooleanType()),
    **dict.fromkeys(("_extracted_at", LANDED_AT), TimestampType()),
    ABSENT_COLUMNS: ArrayType(StringType()),
}


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _order_struct(*names: str, as_text: Iterable[str] = ()) -> StructType:
    types = {**COLUMN_TYPES, **dict.fromkeys(as_text, StringType())}
    return _struct(**{name: types.get(name, StringType()) for name in names})


def get_flag_columns(columns: Iterable[str]) -> list[str]:
    """Return the quality flag columns, matched by prefix so that custom flags are included."""
    return [name for name in columns if name.startswith(FLAG_PREFIX)]


EXPORT_FILES = _struct(
    file_name=StringType(), modified_at=TimestampType(), content=BinaryType()
)
EXPORT_LINES = _order_struct(
    "line_id", *SOURCE_COLUMNS, *LINEAGE_COLUMNS, as_text=SOURCE_COLUMNS
)
EXTRACTED_LINES = _order_struct(
    "line_no", *SOURCE_COLUMNS, *LINEAGE_COLUMNS, as_text=SOURCE_COLUMNS
)
SNAPSHOT_LINES = _order_struct(
    "line_no", *SOURCE_COLUMNS, *LINEAGE_COLUMNS, LANDED_AT, ABSENT_COLUMNS, "snapshot"
)
STAGED_ORDERS = _order_struct("staged_id", *SOURCE_COLUMNS, *LINEAGE_COLUMNS)
STORED_ORDERS = _order_struct(
    "order_id",
    *(name for name in SOURCE_COLUMNS if name != "order_id"),
    *LINEAGE_COLUMNS,
)
ORDERS = _order_struct(*SOURCE_COLUMNS, *LINEAGE_COLUMNS, *DERIVED_COLUMNS)

FILE_REPORT = _struct(
    file_name=StringType(),
    file_format=StringType(),
    is_snapshot=BooleanType(),
    encoding=StringType(),
    status=StringType(),
    record_count=LongType(),
    missing_columns=ArrayType(StringType()),
    unknown_headers=ArrayType(StringType()),
    modified_at=TimestampType(),
    error=StringType(),
)

LOAD_LOG = _struct(
    id=LongType(),
    run_id=StringType(),
    loaded_at=TimestampType(),
    source_file=StringType(),
    records_loaded=LongType(),
    records_skipped=LongType(),
    pipeline_version=StringType(),
    status=StringType(),
)

QUALITY_FLAGS = _struct(
    id=LongType(),
    run_id=StringType(),
    loaded_at=TimestampType(),
    **dict.fromkeys(("total_records", *FLAG_COLUMNS, "igv_flag"), LongType()),
)

FILTER_SETS = _struct(
    filter_id=LongType(),
    years=ArrayType(IntegerType()),
    quarters=ArrayType(IntegerType()),
    departments=ArrayType(StringType()),
    frameworks=ArrayType(StringType()),
    categories=ArrayType(StringType()),
    exclude_cancelled=BooleanType(),
    exclude_zero=BooleanType(),
)
