"""Tests for streaming jobs across restarts, failures and replayed micro-batches."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from spendlens import schema
from spendlens.sources.landing import LandingFolder
from spendlens.sources.tables import Table
from spendlens.streaming.monthly_spend import MonthlySpendTracker
from tests.support import (
    at,
    make_df,
    numbered,
    order,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream rows through a job, failing the first attempt just after its write to force a micro-batch replay."""
    input_path = str(tmp_path / "inbox")
    write_methods = {name: getattr(Table, name) for name in ("append", "replace")}

    def make_failing_write(name):
        def write_then_fail(table, df):
            write_methods[name](table, df)
            raise OSError("made-up failure")

        return write_then_fail

    def run_with_replay(make_job, input_schema, rows):
        make_df(spark, input_schema, numbered(rows, input_schema.names[0])).write.mode(
            "append"
        ).parquet(input_path)
        job = make_job()
        with mock.patch.multiple(
            Table, **{name: make_failing_write(name) for name in write_methods}
        ):
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                job.start(
                    spark.readStream.schema(input_schema).parquet(input_path)
                ).awaitTermination()
        make_job().start(
            spark.readStream.schema(input_schema).parquet(input_path)
        ).awaitTermination()
        return make_job().read()

    return run_with_replay


def test_monthly_spend_counts_first_version_of_each_order_exactly_once(
    spark, tmp_path, deliver
):
    def make_tracker():
        return MonthlySpendTracker(
            spark,
            str(tmp_path / "job"),
            make_df(spark, schema.STORED_ORDERS, [order("S")]),
        )

    first_batch = [
        order("S", subtotal_pen=7),
        order("A", subtotal_pen=8, _source_file="b.csv"),
        order("A", subtotal_pen=20),
    ]
    first_batch += [order("X", order_status="ANULADO"), order(None, subtotal_pen=3)]
    assert collect_tuples(deliver(make_tracker, schema.STAGED_ORDERS, first_batch)) == [
        ("2024-01", 3, 123, 41)
    ]
    second_batch = [
        order("A", order_status="ANULADO"),
        order("X"),
        order(None),
        order("B", subtotal_pen=1),
    ]
    assert collect_tuples(
        deliver(make_tracker, schema.STAGED_ORDERS, second_batch)
    ) == [("2024-01", 4, 124, 31)]
