"""Staging tables that pass data between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens import schema, storage
from spendlens.functions.dates import parse_local_time
from spendlens.functions.numbers import NumberFormat
from spendlens.operators.cleaning import clean
from spendlens.sources.tables import CSV_OPTIONS, WRITE_ID, Table

_MIN_REPARTITION_BYTES = 512 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_LARGEST_ROW_GROUP_BYTES = 128 * 1024 * 1024


class CsvStage(Table):
    """A staging table stored as UTF-8 CSV files with a header. Column types are resolved by name on read."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}.csv", file_format="csv")

    def _fitted(self, df: DataFrame) -> DataFrame:
        if schema.ABSENT_COLUMNS not in df.columns:
            return df
        return df.withColumn(
            schema.ABSENT_COLUMNS, F.array_join(schema.ABSENT_COLUMNS, " ")
        )

    def _read(self, version_path: str, known_schema: StructType | None) -> DataFrame:
        return _read_csv_stage(self.spark, version_path, known_schema).drop(WRITE_ID)


def read_stage(
    default_stage: Table, source: DataFrame | str | None, made_by: str
) -> DataFrame:
    """Read a job's input from ``source`` if given, otherwise from the workspace's ``default_stage``.

    ``source`` may be a DataFrame or the path of a file, a folder or a :class:`Table`. Paths ending in
    ``.csv`` are read as CSV with column names as headers and decimal points; all others as Parquet.
    """
    spark = default_stage.spark
    if isinstance(source, DataFrame):
        return source
    table = default_stage if source is None else Table(spark, source)
    is_table = table.exists()
    if not is_table and (source is None or not storage.exists(spark, source)):
        raise FileNotFoundError(
            f"There is no stage at {table.folder}; run the {made_by} job first"
        )
    if table.folder.lower().endswith(".csv"):
        return _read_csv_stage(spark, table.location() if is_table else source).drop(
            WRITE_ID
        )
    return table.read() if is_table else spark.read.parquet(source)


def _read_csv_stage(
    spark: SparkSession, path: str, known_schema: StructType | None = None
) -> DataFrame:
    """Read a CSV stage and cast the columns it contains to their declared types.

    Only the extract job records absent columns. Its source columns hold raw export text and stay strings.
    """

    def cast_column(name: str) -> Column:
        if name == schema.ABSENT_COLUMNS:
            return F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(r"\w+"), 0)
        value = F.col(name).try_cast(types[name])
        return (
            F.coalesce(parse_local_time(F.col(name)), value)
            if name in schema.DATE_COLUMNS
            else value
        )

    options = {name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    string_schema = known_schema and ", ".join(
        f"`{name}` string" for name in known_schema.names
    )
    df = spark.read.options(**options).csv(path, string_schema)
    types = schema.COLUMN_TYPES | dict.fromkeys(
        schema.get_flag_columns(df.columns), "boolean"
    )
    raw_columns = schema.SOURCE_COLUMNS if schema.ABSENT_COLUMNS in df.columns else ()
    if not raw_columns:
        df = clean(
            df,
            schema.WHOLE_NUMBER_COLUMNS + schema.AMOUNT_COLUMNS,
            NumberFormat.DECIMAL_POINT,
        )
    return df.withColumns(
        {
            name: cast_column(name)
            for name in df.columns
            if name in types and name not in raw_columns
        }
    )


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a small table by its unique ``key`` if its scan would leave most cores idle.

    Each Parquet row group is read by a single task, so this is worthwhile before expensive parsing.
    A table large enough to have a row group per core is returned unchanged, without a shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if not _MIN_REPARTITION_BYTES < size_bytes < cores * _LARGEST_ROW_GROUP_BYTES:
        return scan
    scan_parallelism = size_bytes / _MIN_SPLIT_BYTES
    if scan_parallelism > cores / 2:
        scan_parallelism = scan.select(F.spark_partition_id()).distinct().count()
    return scan if scan_parallelism > cores / 2 else scan.repartition(cores, key)
