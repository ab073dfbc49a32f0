"""Tests for deduplicating tables whose input partitions exceed task memory."""

import pytest
from pyspark.sql import functions as F

from spendlens import schema
from spendlens.operators import dedup
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    measure_peak_task_memory,
    make_record,
    collect_tuples,
)

LINES, LINE_BYTES = 120_000, 4_000


@pytest.fixture
def count_as_large(monkeypatch):
    return lambda size: monkeypatch.setattr(
        dedup, "PARQUET_BYTES_PER_TASK", size, raising=False
    )


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory):
    """Return wide, padded rows that are read by a single task. A third share the same order ID."""
    path = str(tmp_path_factory.mktemp("large") / "lines")
    row_id = F.col("id")
    spark.range(LINES, numPartitions=1).select(
        row_id.alias("line_id"),
        F.when(row_id % 3 == 0, "A").otherwise(row_id.cast("string")).alias("order_id"),
        *(
            F.lit("1").alias(name)
            for name in (*schema.FREE_TEXT_COLUMNS, *schema.TYPED_COLUMNS)
            if name != "category"
        ),
        row_id.cast("string").alias("part_number"),
        F.repeat(F.lit("x"), LINE_BYTES).alias("framework_code"),
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def repeated_lines(spark, tmp_path):
    """Return two batches with every line duplicated, including null IDs and line IDs shared across orders."""
    records = [
        make_record(
            order_id,
            line_id=line_id,
            catalog=catalog,
            _extracted_at=at(day),
            _source_file=source_file,
        )
        for day, source_file in ((1, None), (2, "a.csv"))
        for line_id, catalog in ((None, "x"), (1, None), (2, ""), (3, None))
        for order_id in ("A", "a", None, f"B{day}")
    ]
    make_df(spark, schema.EXPORT_LINES, records * 2).coalesce(1).write.parquet(
        str(tmp_path / "lines")
    )
    return spark.read.parquet(str(tmp_path / "lines"))


def test_deduplicate_keeps_peak_task_memory_below_row_group_size(
    one_row_group, count_as_large
):
    count_as_large(50_000)
    deduplicated_df = dedup.deduplicate(one_row_group.drop("order_id"))
    assert measure_peak_task_memory(deduplicated_df) < LINES * LINE_BYTES / 2
    assert deduplicated_df.count() == LINES


def test_deduplicate_result_is_independent_of_size_threshold(
    repeated_lines, count_as_large
):
    lines_df = repeated_lines.drop("order_id")
    expected = collect_tuples(dedup.deduplicate(lines_df))
    count_as_large(1_000)
    assert_same_rows(collect_tuples(dedup.deduplicate(lines_df)), expected)
