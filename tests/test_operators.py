"""Tests comparing the generic operators with brute-force results on inputs with many partitions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens import schema
from spendlens.operators import dedup, graphs, ordered, similarity
from spendlens.operators.cleaning import conform_to_schema
from spendlens.operators.periods import build_validity_periods
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, at, make_df, order, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def generator():
    return random.Random(13)


def test_conform_to_schema_aligns_columns_by_name(spark):
    conformed_df = conform_to_schema(
        make_df(
            spark,
            "extra string, delivery_quantity int, order_id string",
            [("x", 2, "A")],
        ),
        schema.STORED_ORDERS,
    )
    assert conformed_df.dtypes == make_df(spark, schema.STORED_ORDERS, []).dtypes
    assert collect_tuples(
        conformed_df, "order_id", "delivery_quantity", "subtotal_pen"
    ) == [("A", 2, None)]


def test_deduplicate_without_order_id_removes_only_exact_duplicates(spark):
    lines = [
        (1, None, "a"),
        (2, "", "a"),
        (3, None, "a"),
        (4, None, "b"),
        (5, "X", "a"),
        (6, "x", "a"),
    ]
    deduplicated_df = dedup.deduplicate(
        make_df(spark, "line_id bigint, catalog string, _source_file string", lines)
    )
    assert sorted(collect_tuples(deduplicated_df)) == lines[1:]


def test_position_falls_back_to_row_number_column(spark):
    lines_df = make_df(
        spark,
        "row_number bigint, order_id string, catalog string",
        [(10, "A", "x"), (9, "A", "y"), (None, "A", "z")],
    )
    assert collect_tuples(
        dedup.deduplicate_lines(dedup.with_position(lines_df)), "catalog"
    ) == [("x",)]


def test_rows_are_numbered_across_partitions(spark, generator):
    rows = [
        (generator.choice([5, 5, generator.randrange(99)]), f"n{i}")
        for i in range(2_000)
    ]
    ranked_df = ordered.add_global_row_number(
        make_df(spark, "score int, name string", rows),
        [F.desc("score"), "name"],
        "rank",
    )
    assert ranked_df.select(F.spark_partition_id()).distinct().count() == 8
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        collect_tuples(ranked_df),
        [(*row, rank) for rank, row in enumerate(sorted_rows, 1)],
    )


def test_quantiles_are_exact_for_groups_spanning_partitions(spark, generator):
    groups = {
        "hot": [generator.randrange(-500, 2_000) for _ in range(3_000)],
        "same": [7] * 900,
    }
    groups |= {
        f"g{size}": [generator.randrange(9) for _ in range(size)]
        for size in range(1, 13)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0, "median": 0.5, "p90": 0.9, "greatest": 1}
    result_df = ordered.exact_quantiles(
        make_df(spark, "key string, value bigint", rows),
        ["key"],
        "value",
        probabilities,
    )
    assert_same_rows(
        collect_tuples(
            result_df,
            "key",
            "value_count",
            *(F.col(name).cast("double") for name in probabilities),
        ),
        [
            (key, len(values), *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 7, 1_000])
def test_trailing_sums_span_block_boundaries(spark, generator, block_rows):
    values = [generator.randrange(100) for _ in range(60)]
    result_df = ordered.add_trailing_sums(
        make_df(spark, "id int, value int", enumerate(values)),
        ["id"],
        {"before": "value"},
        5,
        block_rows,
    )
    assert sorted(collect_tuples(result_df, "id", "before")) == [
        (n, sum(values[max(n - 5, 0) : n]) if n else None) for n in range(60)
    ]


def test_validity_periods_are_merged_across_blocks(spark, generator):
    histories = {
        "flickering": generator.choices("AB", k=400),
        "steady": "A" * 500,
        "rare": "A" * 300 + "B" * 300 + "A",
        "once": "C",
    }
    expected = []
    for key, values in histories.items():
        starts = [
            time
            for time, value in enumerate(values)
            if time == 0 or value != values[time - 1]
        ]
        for version, (start, end) in enumerate(zip(starts, [*starts[1:], None]), 1):
            expected.append((key, version, values[start], start, end, end is None))
    observations = [
        (key, time, value)
        for key, values in histories.items()
        for time, value in enumerate(values)
    ]
    periods_df = build_validity_periods(
        make_df(spark, "key string, time int, value string", observations),
        "key",
        "time",
        "value",
    )
    assert_same_rows(collect_tuples(periods_df), expected)


def test_connected_components_on_path_star_and_random_graphs(spark, generator):
    path_nodes = generator.sample(range(1_000, 1_300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((5_000, leaf) for leaf in range(4_800, 5_200)),
        (9, 9),
    ]
    edges += [
        (generator.randrange(-100, 200), generator.randrange(-100, 200))
        for _ in range(150)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_tuples(
            graphs.connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
        ),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_page_rank_matches_exact_solution_within_tolerance(
    spark, generator, max_broadcast_rows
):
    pairs = {(0, buyer) for buyer in range(80)} | {
        (generator.randrange(25), generator.randrange(90)) for _ in range(120)
    }
    pairs |= {
        (500, 500),
        *((600 + step // 2, 600 + (step + 1) // 2) for step in range(20)),
    }
    edges = [
        (left, right, generator.lognormvariate(8, 3)) for left, right in sorted(pairs)
    ]
    nodes = sorted(
        {("left", left) for left, _ in pairs} | {("right", right) for _, right in pairs}
    )
    weights = np.zeros((len(nodes), len(nodes)))
    for left, right, weight in edges:
        weights[nodes.index(("left", left)), nodes.index(("right", right))] = weight
    weights += weights.T
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    ranks_df = graphs.bipartite_page_rank(
        make_df(spark, "a bigint, b bigint, w double", edges),
        max_broadcast_rows=max_broadcast_rows,
    )
    actual = sorted(collect_tuples(ranks_df, "side", "node", "degree", "score"))
    assert [row[:3] for row in actual] == [
        (*node, degree) for node, degree in zip(nodes, (weights > 0).sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=0.005)


@pytest.mark.parametrize("max_bucket_size", [0, 5, 10_000])
def test_finds_all_similar_pairs_regardless_of_bucket_size(
    spark, generator, max_bucket_size
):
    def add_typos(text):
        for _ in range(generator.randrange(4)):
            position = generator.randrange(len(text) + 1)
            text = (
                text[:position]
                + generator.choice(["", "A", "B"])
                + text[position + generator.randrange(2) :]
            )
        return text

    base_texts = [
        "A",
        "ABAB",
        "AAAAAAA",
        "COMERCIALALFASAC",
        "COMERCIALBETASAC",
        "CONSORCIO" + "ABCDEFGHIJK" * 3,
    ]
    texts = sorted(
        {add_typos(base_text) for base_text in base_texts for _ in range(45)} - {""}
    )
    distances = (
        (text_a, text_b, edit_distance(text_a, text_b))
        for text_a, text_b in itertools.combinations(texts, 2)
        if abs(len(text_a) - len(text_b)) < 3
    )
    pairs_df = similarity.find_similar_pairs(
        make_df(spark, "text string", zip(texts)), max_bucket_size
    )
    assert_same_rows(
        collect_tuples(pairs_df), [pair for pair in distances if pair[2] <= 2]
    )


def test_repetitive_names_in_oversized_bucket_yield_few_deletion_variants_and_all_pairs(
    spark,
):
    names_df = make_df(
        spark, "text string", [("A" * length,) for length in (97, 99, 100)]
    )
    assert (
        similarity._deletion_entries(names_df.withColumn("parity", F.lit(0))).count()
        == 9
    )
    pairs_df = similarity.find_similar_pairs(names_df, max_bucket_size=0)
    assert sorted(
        collect_tuples(pairs_df, F.length("text_a"), F.length("text_b"), "distance")
    ) == [(97, 99, 2), (99, 100, 1)]
