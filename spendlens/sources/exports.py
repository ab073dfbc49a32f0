"""Extract records with the 27 source columns from landed files and build a per-file report.

Both formats are first decoded into *pages*. A page is a row holding a file's ``header`` and a bounded
chunk of its ``records``, numbered from ``first_line``. Every file has at least one page. Because
each page includes its header, files with different layouts are mapped without a shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, NULL_MARKERS, BusinessRules
from spendlens.functions.literals import collection_literal
from spendlens.functions.text import strip
from spendlens.schema import ABSENT_COLUMNS, LANDED_AT, SOURCE_COLUMNS
from spendlens.session import run_concurrently
from spendlens.sources.csv_files import read_csv_pages
from spendlens.sources.landing import format_name, has_format, is_snapshot
from spendlens.sources.tables import Table
from spendlens.sources.workbooks import workbook_pages

log = logging.getLogger(__name__)

# Statuses of files with a recognized header.
READABLE_STATUSES = ("ok", "no_records")

# Maximum number of files with issues to log. The file report lists all of them.
MAX_LOGGED_FILES = 100


def decode_files(files: DataFrame) -> DataFrame:
    """Decode all CSV files and workbooks in ``files`` into pages."""
    csv_pages, xlsx_pages = run_concurrently(
        files.sparkSession,
        lambda: read_csv_pages(files.filter(has_format("csv"))),
        lambda: workbook_pages(files.filter(has_format("xlsx"))),
    )
    return csv_pages.unionByName(xlsx_pages, allowMissingColumns=True)


def _map_header_columns(rules: BusinessRules) -> Column:
    """Map each ``header`` cell to its source column, or null if unknown. Column names map to themselves."""
    header_map = collection_literal(
        {**rules.headers, **{name: name for name in SOURCE_COLUMNS}},
        "map<string,string>",
    )
    return F.transform("header", lambda cell: F.try_element_at(header_map, strip(cell)))


def _absent_columns() -> Column:
    return F.array_except(collection_literal(SOURCE_COLUMNS), "columns")


def extract_records(
    pages: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per record with ``line_no``, the 27 source columns as raw strings, and file metadata.

    Unknown columns are dropped, and only the first of any duplicate columns is used. Absent columns,
    missing fields and null markers become null. A file with no recognized header produces no rows.
    """
    positions = F.transform(
        collection_literal(SOURCE_COLUMNS),
        lambda name: F.array_position("columns", name).cast("int") - 1,
    )
    has_header = F.array_size(ABSENT_COLUMNS) < len(SOURCE_COLUMNS)
    return (
        pages.withColumn("columns", _map_header_columns(rules))
        .withColumns({"positions": positions, ABSENT_COLUMNS: _absent_columns()})
        # A non-outer explode makes Spark add an emptiness filter, which would decode each file twice.
        .select(
            "*",
            F.posexplode_outer(F.when(has_header, F.col("records"))).alias(
                "offset", "fields"
            ),
        )
        .filter(F.col("offset").isNotNull())
        .withColumn(
            "fields",
            F.transform(
                "fields", lambda field: F.when(~field.isin(*NULL_MARKERS), field)
            ),
        )
        .selectExpr(
            "first_line + offset AS line_no",
            *(
                f"get(fields, positions[{index}]) AS `{name}`"
                for index, name in enumerate(SOURCE_COLUMNS)
            ),
            "file_name AS _source_file",
            f"modified_at AS {LANDED_AT}",
            ABSENT_COLUMNS,
        )
    )


def file_report(
    pages: DataFrame, undecoded_files: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per file in ``pages`` or ``undecoded_files`` with its format and read status.

    ``status`` is the first match among ``unsupported``, ``unreadable`` (see ``error``),
    ``no_header``, ``no_records`` and ``ok``. For the last two, ``missing_columns`` and
    ``unknown_headers`` describe any schema drift.
    """
    return _mark_empty_files(_build_report(pages, undecoded_files, rules))


def build_header_report(
    pages: DataFrame, undecoded_files: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build a partial :func:`file_report` from headers only. Complete it with :func:`with_record_counts`."""
    return _build_report(pages, undecoded_files, rules).withColumn(
        "record_count", F.lit(0)
    )


def count_records(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of extracted lines per ``file_name``."""
    return lines.groupBy(F.col("_source_file").alias("file_name")).count()


def with_record_counts(header_report: DataFrame, counts: DataFrame) -> DataFrame:
    """Join ``counts`` from :func:`count_records` to a header report to produce the full :func:`file_report`."""
    report = header_report.join(counts, "file_name", "left").withColumn(
        "record_count", F.coalesce("count", F.lit(0))
    )
    return _mark_empty_files(report.drop("count"))


def _mark_empty_files(report: DataFrame) -> DataFrame:
    is_empty = (F.col("status") == "ok") & (F.col("record_count") == 0)
    return report.withColumn(
        "status", F.when(is_empty, "no_records").otherwise(F.col("status"))
    )


def _build_report(
    pages: DataFrame, undecoded_files: DataFrame, rules: BusinessRules
) -> DataFrame:
    files = pages.groupBy(
        "file_name", "modified_at", "encoding", "error", "header"
    ).agg(F.sum("record_count").alias("record_count"))
    has_header = F.col("absent").isNotNull() & (F.size("absent") < len(SOURCE_COLUMNS))
    unknown_headers = F.filter(
        F.transform("header", strip),
        lambda cell, index: (cell != "") & F.get("columns", index).isNull(),
    )
    status = (
        F.when(format_name() == "other", "unsupported")
        .when(F.col("error").isNotNull(), "unreadable")
        .when(~has_header, "no_header")
        .otherwise("ok")
    )
    return (
        files.unionByName(undecoded_files.select("file_name"), allowMissingColumns=True)
        .withColumn("columns", _map_header_columns(rules))
        .withColumn("absent", _absent_columns())
        .select(
            "file_name",
            format_name().alias("file_format"),
            is_snapshot().alias("is_snapshot"),
            "encoding",
            status.alias("status"),
            F.when(has_header, F.col("record_count"))
            .otherwise(0)
            .alias("record_count"),
            F.when(has_header, F.col("absent")).alias("missing_columns"),
            F.when(has_header, unknown_headers).alias("unknown_headers"),
            "modified_at",
            "error",
        )
    )


def validate_files(files: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Build the :func:`file_report` for all files, including snapshots, without extracting records."""
    return file_report(
        decode_files(files), files.filter(format_name() == "other"), rules
    )


def is_readable() -> Column:
    """Return a file report predicate matching files that were read, with or without records."""
    return F.col("status").isin(*READABLE_STATUSES)


def lacks_order_ids() -> Column:
    """Return a file report predicate matching readable exports with no order id column."""
    return is_readable() & F.array_contains("missing_columns", "order_id")


def log_file_issues(report: DataFrame) -> None:
    """Log skipped files first, then files with unknown columns or no order id column."""
    issues_df = report.filter(
        ~is_readable() | (F.size("unknown_headers") > 0) | lacks_order_ids()
    )
    files = (
        issues_df.orderBy(is_readable(), "file_name")
        .limit(MAX_LOGGED_FILES + 1)
        .collect()
    )
    for file in files[:MAX_LOGGED_FILES]:
        if file.status not in READABLE_STATUSES:
            log.warning(
                "%s: skipped as %s%s",
                file.file_name,
                file.status,
                f" ({file.error})" if file.error else "",
            )
            continue
        if file.unknown_headers:
            log.info(
                "%s: dropped unknown columns %s",
                file.file_name,
                ", ".join(file.unknown_headers),
            )
        if "order_id" in file.missing_columns:
            log.warning("%s: has no order id column", file.file_name)
    if len(files) > MAX_LOGGED_FILES:
        log.warning("More files had problems; the file report lists them all")


def read_workbooks(
    files: DataFrame, error_table: Table, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Run :func:`extract_records` on workbooks, listing unreadable ones and their errors in ``error_table``."""
    pages = workbook_pages(files)
    errors = error_table.replace(
        pages.filter(F.col("error").isNotNull()).select(
            "file_name", "modified_at", "error"
        )
    )
    if count := errors.count():
        log.warning(
            "Skipped %d unreadable workbooks; %s lists them with their errors",
            count,
            error_table.folder,
        )
    return extract_records(pages, rules)
