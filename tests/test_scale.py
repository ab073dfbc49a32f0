"""Tests for physical plan properties that matter only on large or skewed data."""

import re
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens import storage
from spendlens.analytics import dashboard, facets
from spendlens.jobs.load import run_load
from spendlens.operators import dedup, graphs
from spendlens.operators.joins import join_lookup
from spendlens.plans import cleaning, ingestion, loading, market, quality, reports
from spendlens.plans import dashboard as dashboard_queries
from spendlens.plans.data_folder import read_table
from spendlens.session import apply_tuning_conf, get_tuning_conf
from spendlens.sources import landing, stages, tables
from spendlens.sources.csv_files import read_csv_pages
from tests.support import (
    TODAY,
    find_plan_ancestors,
    build_csv_export,
    executed_plans,
    get_executed_plan,
    write_landing_files,
    order,
    make_orders_df,
    make_record,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(0, 300_000, numPartitions=16).select(
        F.col("id").alias("line_id"), key.alias("order_id")
    )


def test_join_to_own_aggregate_uses_skew_join(skewed, configure):
    configure(SMALL_PARTITIONS_CONF)
    joined_df = join_lookup(
        skewed, skewed.groupBy("order_id").count(), ["order_id"]
    ).filter(F.col("line_id") < F.col("count"))
    assert "skew=true" in get_executed_plan(joined_df)


def test_deduplication_applies_partial_window_group_limit_before_shuffle(skewed):
    above_shuffle, below_shuffle = get_executed_plan(
        dedup.deduplicate_lines(skewed)
    ).split("Exchange hashpartitioning")
    assert (
        re.search(r"WindowGroupLimit .*Partial", below_shuffle)
        and "Final" in above_shuffle
    )


def test_small_upsert_does_not_shuffle_stored_rows(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with executed_plans(spark) as plans:
        loading.upsert_latest_orders(spark, f"{data_root}/sf0.01")
    scan_ancestors = [
        ancestors
        for plan in plans
        for ancestors in find_plan_ancestors(plan, "Scan parquet .*stored_orders")
    ]
    assert scan_ancestors and not any(
        re.search("Exchange hashpartitioning|Sort", node) for node in scan_ancestors[-1]
    )


def test_load_parses_specs_only_after_dropping_existing_orders(
    spark, data_root, workspace, configure
):
    configure({"spark.sql.debug.maxToStringFields": 100})
    with executed_plans(spark) as plans:
        run_load(
            workspace,
            read_table(spark, f"{data_root}/sf0.001", "staged_orders"),
            today=TODAY,
        )
    parsing_plans = [plan for plan in plans if "PROCESADOR" in plan]
    assert len(parsing_plans) == 1 and parsing_plans[0].rindex(
        "PROCESADOR"
    ) < parsing_plans[0].index("WindowGroupLimit")


def test_oversized_file_lines_are_shuffled_once(
    spark, tmp_path, configure, many_partitions
):
    files = {"a.csv": build_csv_export([make_record("A")] * 2_000)}
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    landing_files = landing.open_landing(
        spark, write_landing_files(tmp_path / "landing", files), max_whole_bytes=100
    )
    with executed_plans(spark) as plans:
        assert (
            read_csv_pages(landing_files, records_per_page=50)
            .agg(F.sum("record_count"))
            .first()[0]
            == 2_000
        )
    [text_scan_plan] = [plan for plan in plans if "Scan text" in plan]
    scan_ancestors, _ = find_plan_ancestors(text_scan_plan, "Scan text")
    assert sum(node.startswith("Exchange") for node in scan_ancestors) == 1


def test_large_partition_is_written_by_multiple_tasks(
    spark, skewed, tmp_path, configure
):
    configure(SMALL_PARTITIONS_CONF)
    table = tables.Table(spark, str(tmp_path), partition_by=("hot",))
    table.replace(skewed.withColumn("hot", (F.col("order_id") == 0).cast("int")))
    assert len(list(Path(table.location()).glob("*/hot=1/*.parquet"))) > 4


def test_order_table_files_are_sorted_by_department(spark, workspace):
    departments = ["PUNO", "CUSCO", "TACNA", "LIMA", "ICA"]
    table = workspace.warehouse.orders
    table.append(
        make_orders_df(
            spark, [order(name, delivery_department=name) for name in departments]
        )
    )
    [file] = Path(table.location()).glob("*/order_year=2024/order_quarter=1/*.parquet")
    assert pq.ParquetFile(file).read()["delivery_department"].to_pylist() == sorted(
        departments
    )


def test_selection_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, workspace
):
    records = [
        order("A"),
        order("B", published_date=datetime(2023, 5, 1)),
        order("C", published_date=None),
    ]
    orders_df = workspace.warehouse.orders.replace(make_orders_df(spark, records))
    filtered_df = facets.select_orders(
        orders_df, facets.Selection(years=[2024], quarters=[1], departments=["LIMA"])
    )
    with mock.patch("builtins.print") as mock_print:
        dashboard.monthly_spend(filtered_df).explain("formatted")
    plan = mock_print.call_args.args[0]
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ = 2024.*order_quarter#\d+ = 1", plan
    )
    assert (
        "EqualTo(delivery_department,LIMA)" in plan
        and "product_description" not in plan
    )
    assert orders_df.count() == 3


@pytest.mark.parametrize(
    "query",
    [
        reports.raw_monthly_spend,
        dashboard_queries.facet_slice,
        dashboard_queries.facet_values,
        dashboard_queries.overview_kpis,
        dashboard_queries.supplier_ranking,
        quality.flag_rate_drift,
        market.unit_price_outliers,
        market.similar_supplier_names,
    ],
)
def test_query_avoids_python_udfs_cross_joins_and_single_partition_bottlenecks(
    spark, data_root, query
):
    with executed_plans(spark) as plans:
        query(spark, f"{data_root}/sf0.001").collect()
    assert plans and not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop", "".join(plans)
    )
    # A single-partition exchange is allowed only to combine partial global aggregates (one row per task).
    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", "".join(plans))
    assert all(
        "Aggregate(keys=[], functions=[partial_" in node for node in exchange_inputs
    )


def test_csv_ingestion_uses_python_only_to_unpack_files(spark, data_root):
    with executed_plans(spark) as plans:
        ingestion.read_csv_exports(spark, f"{data_root}/sf0.001").collect()
    assert re.findall(r"(?:Python|Arrow) \w+", "".join(plans)) == ["Arrow write"]


def test_spec_report_parses_only_required_spec_once_per_description(spark, data_root):
    plan = get_executed_plan(
        dashboard_queries.ram_distribution(spark, f"{data_root}/sf0.001")
    )
    assert plan.count("(?U)RAM") == 1 and "(?U)PROCESADOR" not in plan


def test_description_is_uppercased_once_for_all_specs(spark, data_root):
    plan = get_executed_plan(
        cleaning.parse_product_specs(spark, f"{data_root}/sf0.001")
    )
    assert plan.count("upper(collate(product_description") == 1


def test_repartitions_only_tables_with_too_few_row_groups(
    spark, data_root, monkeypatch
):
    orders_df = spark.read.parquet(f"{data_root}/sf0.1/stored_orders.parquet")
    assert (
        stages.repartition_if_small(orders_df, "order_id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(stages, "_LARGEST_ROW_GROUP_BYTES", 1_000)
    assert stages.repartition_if_small(orders_df, "order_id") is orders_df


def test_connected_components_converges_in_few_iterations_on_long_path(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_PASSES", 16)
    components_df = graphs.connected_components(
        spark.range(10_000).select("id", (F.col("id") + 1).alias("next"))
    )
    assert components_df.groupBy("component").count().collect() == [(0, 10_000)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    storage.checkpoint(spark.range(3))
    assert list(checkpoint_dir.glob("*/rdd-*"))
    with storage.temporary_tables(spark, "probe") as save:
        assert save(spark.range(3)).count() == 3 and list(
            checkpoint_dir.glob("probe-*")
        )
    assert not list(checkpoint_dir.glob("probe-*"))


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.new_scratch_path(mock_spark, "probe")


def test_tuning_preserves_user_overrides(spark, configure):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    configure({conf_key: "9000"})
    assert (
        conf_key in get_tuning_conf(spark)
        and apply_tuning_conf(spark).conf.get(conf_key) == "9000"
    )


@pytest.mark.parametrize("query", [reports.top_suppliers, loading.insert_new_orders])
def test_query_preserves_session_conf(spark, data_root, query):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        query(session, f"{data_root}/sf0.001").count()
        and session.conf.getAll == original_conf
    )
