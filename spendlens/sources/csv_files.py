"""Parse CSV exports into pages of records using only built-in Spark functions.

Spark's CSV reader supports one encoding and one column layout per scan and cannot skip a preamble,
but all three vary between export files. Records and fields are therefore parsed with regular
expressions. A quote opens a quoted field only at the start of a field; elsewhere, as in
``LED 15"``, it is a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.config import PREAMBLE_LINES
from spendlens.operators.joins import broadcast_if_small, join_lookup
from spendlens.sources.landing import (
    MAX_BROADCAST_FILES,
    MAX_WHOLE_FILE_BYTES,
    OVERSIZED,
    is_snapshot,
    read_oversized_file_lines,
)
from spendlens.storage import checkpoint

RECORDS_PER_PAGE = 2_000

# Records are delimited by unquoted line breaks, and fields by unquoted commas.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|{_OPENING_QUOTE}{_QUOTED_TEXT}"?|"|\r(?!\n))++'
_FIELD_PATTERN = rf'((?:"{_QUOTED_TEXT}"?)?+[^,]*)(?:,|\z)'

# A quoted field is a sequence of quoted segments; the "" between adjacent segments is an escaped quote.
_QUOTED_SEGMENT = r'\G"([^"]*+)"?(?=("?))'

# Match a line that ends outside quotes, assuming it starts outside or inside quotes respectively.
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?>[^,]*)'
_CLOSED_IF_STARTED_CLOSED = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_CLOSED_IF_STARTED_OPEN = rf'\A{_QUOTED_TEXT}"(?>[^,]*)(?:,{_CLOSED_FIELD})*+\z'

# Column suffixes for the assumed initial state: outside quotes (0) or inside quotes (1).
_QUOTE_STATES = (0, 1)


def read_csv_pages(
    files: DataFrame,
    records_per_page: int = RECORDS_PER_PAGE,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse each CSV file into one page, or into multiple pages across tasks if it is oversized."""
    if OVERSIZED in files.columns:
        is_oversized = F.col(OVERSIZED).isNotNull()
        lines, oversized_count = read_oversized_file_lines(files)
    else:
        is_oversized = F.length("content") > max_whole_bytes
        oversized_count = files.filter(is_oversized).count()
        lines = (
            _read_archived_lines(files.filter(is_oversized), max_whole_bytes)
            if oversized_count
            else None
        )
    pages = _as_pages(
        _with_record_texts(files.filter(~is_oversized)),
        F.col("header_text"),
        first_record=F.lit(0),
    )
    return (
        pages.unionByName(_split_file_pages(lines, oversized_count, records_per_page))
        if oversized_count
        else pages
    )


def _preamble_line_count() -> Column:
    return F.when(is_snapshot(), 0).otherwise(PREAMBLE_LINES)


def _encoding_name(is_utf8: Column) -> Column:
    return F.when(is_utf8, "utf-8").otherwise("latin-1")


def _decode_content(content: Column) -> Column:
    return F.when(F.col("encoding") == "utf-8", content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def _split_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        return F.when(
            field.startswith('"'), F.regexp_replace(field, _QUOTED_SEGMENT, "$1$2")
        ).otherwise(field)

    return F.transform(F.regexp_extract_all(record, F.lit(_FIELD_PATTERN), 1), unquote)


def _as_pages(df: DataFrame, header_text: Column, first_record: Column) -> DataFrame:
    """Build pages from the ``texts`` column, an array of raw records. Record 0 of a file is its header."""
    data_records = F.when(
        first_record == 0, F.slice("texts", 2, F.size("texts"))
    ).otherwise(F.col("texts"))
    return df.select(
        "file_name",
        "modified_at",
        "encoding",
        _split_fields(header_text).alias("header"),
        F.greatest(first_record, F.lit(1)).cast("bigint").alias("first_line"),
        F.size(data_records).alias("record_count"),
        F.transform(data_records, _split_fields).alias("records"),
    )


def _with_record_texts(files: DataFrame) -> DataFrame:
    content = F.col("content")
    preamble_pattern = F.format_string(
        r"\A\x{FEFF}?(?:[^\n]*+\n?){%d}", _preamble_line_count()
    )
    with_encoding = files.withColumn(
        "encoding", _encoding_name(F.is_valid_utf8(content.cast("string")))
    )
    with_body = with_encoding.withColumn(
        "body", F.regexp_replace(_decode_content(content), preamble_pattern, "")
    )
    # Extract the header separately so that header-only queries skip record parsing.
    header = F.regexp_substr("body", F.lit(_RECORD_PATTERN))
    return with_body.withColumns(
        {"header_text": header, "texts": _split_records(F.col("body"))}
    )


def _read_archived_lines(files: DataFrame, split_bytes: int) -> DataFrame:
    """Read large archived files as lines. The task that scans a file only divides it into line-aligned splits."""
    # Latin-1 round-trips bytes losslessly, regardless of the file's actual encoding.
    without_bom = F.regexp_replace(
        F.decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", ""
    )
    splits = F.regexp_extract_all(
        without_bom, F.lit(rf"(?s).{{1,{split_bytes}}}+[^\n]*+\n?"), 0
    )
    lines = F.split(F.regexp_replace("text", r"\n\z", ""), "\n")
    return (
        files.select(
            "file_name", "modified_at", F.posexplode(splits).alias("split", "text")
        )
        .repartition("file_name", "split")
        .select(
            "file_name",
            "modified_at",
            "split",
            F.posexplode(lines).alias("position", "line"),
        )
        .withColumn("line", F.encode("line", "ISO-8859-1").cast("string"))
    )


def _split_file_pages(
    lines: DataFrame, file_count: int, records_per_page: int
) -> DataFrame:
    """Build pages from files read as one ``line`` per row, ordered by ``position`` within each ``split``.

    Quotes, commas and line feeds are the same bytes in both encodings, so lines are regrouped into
    pages of complete records first and decoded once the encoding of the entire file is known.
    """
    lines = _number_records(lines)

    def get_page_start(record: Column) -> Column:
        # The header gets its own page, and each group below holds at most one page of records.
        return F.when(record <= 0, record).otherwise(
            record - (record - 1) % records_per_page
        )

    first_record, first_in_split, last_in_split = (
        get_page_start(F.col(name)) for name in ("record", "before", "last")
    )
    sorted_lines = F.array_sort(
        F.collect_list(F.when(~F.col("skipped"), F.struct("position", "line")))
    )
    fragments = checkpoint(
        lines.groupBy(
            "file_name", "split", "modified_at", first_record.alias("first_record")
        ).agg(
            F.concat(F.array_join(sorted_lines["line"], "\n"), F.lit("\n")).alias(
                "content"
            ),
            F.bool_and(F.is_valid_utf8("line")).alias("is_utf8"),
            F.bool_or(first_record.isin(first_in_split, last_in_split)).alias(
                "at_edge"
            ),
        )
    )
    # A split's lines are already co-located. Only its first and last pages can span splits and need another shuffle.
    boundary_groups = fragments.filter("at_edge").groupBy(
        "file_name", "modified_at", "first_record"
    )
    merged_content = F.array_join(
        F.array_sort(F.collect_list(F.struct("split", "content")))["content"], ""
    )
    raw_pages = (
        boundary_groups.agg(
            merged_content.alias("content"), F.bool_and("is_utf8").alias("is_utf8")
        )
        .unionByName(fragments.filter("NOT at_edge").drop("split", "at_edge"))
        .withColumn("content", F.col("content").cast("binary"))
    )
    file_metadata = raw_pages.groupBy("file_name").agg(
        _encoding_name(F.bool_and("is_utf8")).alias("encoding"),
        F.max(F.when(F.col("first_record") == 0, F.col("content"))).alias(
            "header_content"
        ),
    )
    file_metadata = broadcast_if_small(file_metadata, file_count, MAX_BROADCAST_FILES)
    decoded_pages = join_lookup(raw_pages, file_metadata, ["file_name"]).withColumn(
        "texts", _split_records(_decode_content(F.col("content")))
    )
    return _as_pages(
        decoded_pages,
        F.get(_split_records(_decode_content(F.col("header_content"))), 0),
        F.col("first_record"),
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` number and ``skipped`` flag.

    A task cannot know whether its split starts inside a quoted field, so it counts records for both
    initial states. One summary row per split then resolves the actual state and the numbers of the last
    records that start before the split begins (``before``) and before it ends (``last``).
    """
    split_window = Window.partitionBy("file_name", "split").orderBy("position")
    file_window = Window.partitionBy("file_name").orderBy("split")
    line = F.col("line")
    in_preamble = F.col("in_preamble")

    closed_patterns = {
        "leaves_open_0": _CLOSED_IF_STARTED_CLOSED,
        "leaves_open_1": _CLOSED_IF_STARTED_OPEN,
    }
    lines = (
        lines.withColumns(
            {name: ~line.rlike(pattern) for name, pattern in closed_patterns.items()}
        )
        .withColumn("is_empty", line.isin("", "\r"))
        .withColumn(
            "in_preamble",
            (F.col("split") == 0)
            & (F.row_number().over(split_window) <= _preamble_line_count()),
        )
        .withColumns({name: F.col(name) & ~in_preamble for name in closed_patterns})
        .withColumn("skippable", in_preamble | F.col("is_empty"))
        .transform(_track_quote_state, split_window)
    )
    for state in _QUOTE_STATES:
        starts_record = ~F.col(f"open_before_{state}") & ~F.col("skippable")
        lines = lines.withColumn(
            f"started_{state}", F.count_if(starts_record).over(split_window)
        )

    def select_by_state(prefix: str, starts_open_col: str) -> Column:
        return F.when(F.col(starts_open_col), F.col(f"{prefix}_1")).otherwise(
            F.col(f"{prefix}_0")
        )

    split_record_count = select_by_state("started", "open_before_0")
    last_record = F.sum(split_record_count).over(file_window) - 1
    splits = (
        lines.groupBy("file_name", "split")
        .agg(
            *(
                F.max_by(f"open_after_{state}", "position").alias(
                    f"leaves_open_{state}"
                )
                for state in _QUOTE_STATES
            ),
            *(
                F.max(f"started_{state}").alias(f"started_{state}")
                for state in _QUOTE_STATES
            ),
        )
        .transform(_track_quote_state, file_window)
        .select(
            "file_name",
            "split",
            F.col("open_before_0").alias("starts_open"),
            (last_record - split_record_count).alias("before"),
            last_record.alias("last"),
        )
    )
    return lines.join(splits, ["file_name", "split"]).withColumns(
        {
            "record": F.col("before") + select_by_state("started", "starts_open"),
            "skipped": F.col("skippable")
            & ~select_by_state("open_before", "starts_open"),
        }
    )


def _track_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add flags for whether a quoted field is open before and after each row (a line or a split).

    ``leaves_open_0`` and ``leaves_open_1`` define each row's transition: it preserves the state, flips
    it, or resets it to a fixed value. The current state is therefore the last reset value (or the
    initial state if there is none) combined with the parity of the flips since then.
    """
    from_closed = F.col("leaves_open_0")
    from_open = F.col("leaves_open_1")
    flips = F.col("flips")
    reset_offset = F.when(from_closed == from_open, from_closed.cast("int") + flips)
    return (
        df.withColumn("flips", F.count_if(from_closed & ~from_open).over(window))
        .withColumn("forced", F.last(reset_offset, ignorenulls=True).over(window))
        .withColumns(
            {
                f"open_after_{state}": (F.coalesce("forced", F.lit(state)) + flips) % 2
                == 1
                for state in _QUOTE_STATES
            }
        )
        .withColumns(
            {
                f"open_before_{state}": F.lag(
                    f"open_after_{state}", 1, bool(state)
                ).over(window)
                for state in _QUOTE_STATES
            }
        )
    )
