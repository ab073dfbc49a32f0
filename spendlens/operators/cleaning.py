"""Parse the raw string columns of an export into typed, standardised values.

Exports may be partial, so cleaning applies to whichever columns are present. Columns that
are already typed, as in a replayed snapshot, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens import schema
from spendlens.config import PIPELINE_VERSION
from spendlens.functions.dates import parse_local_time
from spendlens.functions.numbers import NumberFormat, parse_amount, parse_whole_number
from spendlens.functions.text import normalize_text


def clean(
    lines: DataFrame,
    columns: Iterable[str] = schema.SOURCE_COLUMNS,
    notation: NumberFormat = NumberFormat.DECIMAL_COMMA,
) -> DataFrame:
    """Parse dates and numbers and standardise free text in ``columns``.

    Ids and codes stay exactly as exported.
    """
    return lines.withColumns(build_cleaning_expressions(lines, columns, notation))


def build_cleaning_expressions(
    lines: DataFrame,
    columns: Iterable[str] = schema.SOURCE_COLUMNS,
    notation: NumberFormat = NumberFormat.DECIMAL_COMMA,
) -> dict[str, Column]:
    """Return the expressions that :func:`clean` applies, keyed by column name."""
    cleaners = {
        **dict.fromkeys(schema.DATE_COLUMNS, parse_local_time),
        **dict.fromkeys(
            schema.AMOUNT_COLUMNS, partial(parse_amount, notation=notation)
        ),
        **dict.fromkeys(
            schema.WHOLE_NUMBER_COLUMNS, partial(parse_whole_number, notation=notation)
        ),
        **dict.fromkeys(schema.FREE_TEXT_COLUMNS, normalize_text),
    }
    string_columns = {
        name for name, data_type in lines.dtypes if data_type == "string"
    }.intersection(columns)
    return {
        name: cleaner(F.col(name))
        for name, cleaner in cleaners.items()
        if name in string_columns
    }


def add_lineage_columns(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Add the extraction timestamp and pipeline version, overwriting any existing values."""
    return lines.withColumns(
        {"_extracted_at": F.lit(run_time), "_pipeline_version": F.lit(PIPELINE_VERSION)}
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast ``df`` to ``target_schema`` by column name, dropping extra columns and filling missing ones with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str) -> Column | str:
        target_type = target_schema[name].dataType
        if source_types.get(name) == target_type:
            return name
        return (
            (F.col(name) if name in source_types else F.lit(None))
            .cast(target_type)
            .alias(name)
        )

    return df.select(*map(conform_column, target_schema.names))
