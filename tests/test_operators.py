"""Test the generic operators against brute-force results, above and below their size thresholds."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from reelmarket.operators import cleaning, graph, joins, numbering, timeseries
from reelmarket.operators.correlation import correlate_series
from reelmarket.scratch import materialize
from tests.support import assert_same_rows, assert_same_table, get_final_plan, to_tuples


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_dates(count: int) -> list[date]:
    return [date(1970, 1, 1) + timedelta(offset) for offset in range(count)]


@pytest.fixture
def separate_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        row[-1] for row in to_tuples(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = ["hot"] * 500 + [None] * 200 + [f"k{i}" for i in range(300)]
    df = table(spark, key=keys, value=[i % 7 for i in range(1_000)])
    lookup_df = table(spark, key=["hot", "hot", "k1", "unused", None], label=range(5))
    joined_df = joins.lookup_join(df, lookup_df, "key", how)
    assert re.search(r"SortMergeJoin \[key#\d+, _salt", get_final_plan(joined_df))
    assert_same_table(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, no_broadcast, separate_tasks
):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 20_000, numPartitions=64).select(skewed_key)
    joined_df = joins.lookup_join(df, spark.range(20_000).toDF("key"), "key")
    assert largest_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize(
    "extra", ["map('a', id)", "array(struct(map(1, 2)))", "parse_json('1')"]
)
def test_salted_join_preserves_unhashable_columns(spark, no_broadcast, extra):
    df = spark.range(10).selectExpr("id % 2 AS key", f"{extra} AS extra")
    joined_df = joins.lookup_join(df, spark.range(1).toDF("key"), "key")
    assert joined_df.dtypes == df.dtypes and len(joined_df.collect()) == 5


def test_partition_assignment_is_deterministic(spark, no_broadcast, separate_tasks):
    df = spark.range(0, 20_000, numPartitions=4).withColumn("key", col("id") % 5)
    lookup_df = spark.range(5).toDF("key")

    def collect_with_partition_id(result_df):
        return sorted(to_tuples(result_df.select("*", spark_partition_id())))

    join_runs = [
        collect_with_partition_id(joins.lookup_join(df, lookup_df, "key"))
        for _ in range(2)
    ]
    numbering_runs = [
        collect_with_partition_id(numbering.number_rows(df, ["id"], "place"))
        for _ in range(2)
    ]
    assert join_runs[0] == join_runs[1] and numbering_runs[0] == numbering_runs[1]


def test_small_aggregate_of_large_table_is_broadcast_after_materializing(spark):
    lookup_df = spark.range(5_000_000).select((col("id") % 3).alias("key")).distinct()
    assert not joins.fits_broadcast(lookup_df)
    plan = get_final_plan(
        joins.lookup_join(spark.range(100).toDF("key"), materialize(lookup_df), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("threshold", "fits"), [("7k", False), ("8KB", True), ("7999", False)]
)
def test_broadcast_threshold_supports_size_units(spark, configure, threshold, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert joins.fits_broadcast(spark.range(1_000)) == fits


@pytest.mark.parametrize("max_inline", [2, 100])
def test_cross_join_items_returns_cartesian_product(spark, max_inline):
    items = [3, 1, 1, None, 2**60 + 1, 8, 9]
    joined_df = joins.cross_join_items(
        spark.range(20), table(spark, item=items), max_inline
    )
    assert_same_rows(joined_df, product(range(20), items))


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    keys = list(
        {
            (rng.choice("aAé🎬～"), rng.randint(-(2**63), 2**63 - 1))
            for _ in range(3_000)
        }
    )
    texts, numbers = zip(*keys)
    df = table(spark, text=texts, number=numbers).repartition(partitions)
    numbered_df = numbering.number_rows(df, ["text", "number"], "place")
    assert_same_rows(
        numbered_df,
        [(*key, row_number) for row_number, key in enumerate(sorted(keys), start=1)],
    )


@pytest.mark.parametrize("partitions", [1, 4, 8, 64])
def test_row_numbering_avoids_skew_on_clustered_keys(spark, separate_tasks, partitions):
    keys_df = spark.range(0, 50_000, 1, partitions).union(spark.range(2**62, 2**62 + 5))
    assert (
        largest_partition_fraction(numbering.number_rows(keys_df, ["id"], "place"))
        < 0.2
    )


@pytest.mark.parametrize("max_inline", [2, 100])
def test_dense_ids_follow_code_point_order_with_nulls_last(spark, max_inline):
    expected_ids = {"": 1, " b": 2, '"\\': 3, "B": 4, "b": 5, "～": 6, "🎬": 7, None: 8}
    names = [*expected_ids, "b", None]
    numbered_df = numbering.with_dense_id(
        table(spark, name=names), "name", "id", max_inline
    )
    assert_same_rows(numbered_df, [(name, expected_ids[name]) for name in names])


def test_stack_unions_by_column_name(spark):
    union_df = cleaning.stack([table(spark, a=[1], b=[2]), table(spark, c=[3], a=[4])])
    assert union_df.columns == ["a", "b", "c"]
    assert_same_rows(union_df, [(1, 2, None), (4, None, 3)])


@pytest.mark.parametrize("decay", [0.94, 0.3])
def test_ewma_matches_recurrence_on_long_series(spark, decay):
    values = np.random.default_rng(0).lognormal(0, 3, 36_500).tolist()
    df = table(
        spark, key=["a"] * len(values), trade_date=make_dates(len(values)), value=values
    )
    ewma_df = timeseries.with_ewma(df, "key", "value", decay, "mean")
    expected = accumulate(
        values, lambda mean, value: decay * mean + (1 - decay) * value
    )
    assert_same_rows(
        ewma_df.select("trade_date", "mean"),
        zip(make_dates(len(values)), expected),
        1e-12,
    )


@pytest.mark.parametrize("decay", [1e-200, 0.94, 1 - 1e-12])
def test_ewma_matches_recurrence_per_key_with_extreme_initial_value(spark, decay):
    series = {"a": [1e250] + [1.0] * 9_999, "b": [2.0, 0.0, 3.0]}
    rows, expected = [], []
    for key, values in series.items():
        means = accumulate(
            values, lambda mean, value: decay * mean + (1 - decay) * value
        )
        for day, value, mean in zip(make_dates(len(values)), values, means):
            rows.append((key, day, value))
            expected.append((key, day, value, mean))
    df = spark.createDataFrame(rows, "key string, trade_date date, value double")
    ewma_df = timeseries.with_ewma(df, "key", "value", decay, "mean")
    assert_same_rows(ewma_df, expected, 1e-11)


def test_ewma_preserves_leading_nulls_and_treats_later_nulls_as_zero(spark):
    df = table(
        spark, key="aaaa", trade_date=make_dates(4), value=[None, 8.0, None, 2.0]
    )
    ewma_df = timeseries.with_ewma(df, "key", "value", 0.5, "mean")
    assert_same_rows(
        ewma_df.select("trade_date", "mean"), zip(make_dates(4), [None, 4.0, 2.0, 2.0])
    )


def test_asof_expansion_maps_dates_to_next_row_within_tolerance(spark):
    calendar = make_dates(12)
    df = table(spark, key="aaa", trade_date=[calendar[2], calendar[3], calendar[10]])
    expanded_df = timeseries.expand_for_asof_join(df, "key", "since", max_wait=2)
    pairs = [(0, 2), (1, 2), (2, 2), (3, 3), (8, 10), (9, 10), (10, 10)]
    expected = [
        (calendar[asof_day], calendar[trade_day]) for asof_day, trade_day in pairs
    ]
    assert_same_rows(expanded_df.select("since", "trade_date"), expected)


@pytest.mark.parametrize("series_per_tile", [2, 64])
def test_tiled_correlations_match_pairwise_correlations(spark, series_per_tile):
    rng = np.random.default_rng(3)
    wide_pdf = pd.DataFrame(
        rng.normal(0, 0.01, (40, 7)), make_dates(40), list("abcdefg")
    )
    wide_pdf["flat"] = 0.1
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.3)
    wide_pdf.iloc[0] = np.nan
    wide_pdf.iloc[0, 0] = 1e9
    wide_pdf.iloc[3:, 1] = np.nan
    long_pdf = wide_pdf.stack().reset_index()
    series_df = table(
        spark,
        name=long_pdf["level_1"],
        trade_date=long_pdf["level_0"],
        value=long_pdf[0],
    )

    def correlate_pair(left: str, right: str) -> tuple:
        x, y = wide_pdf[[left, right]].dropna().to_numpy().T
        is_defined = len(x) >= 3 and "flat" not in (left, right)
        return (
            left,
            right,
            len(x),
            float(np.corrcoef(x, y)[0, 1]) if is_defined else None,
        )

    expected = [
        row
        for names in product(wide_pdf, wide_pdf)
        if (row := correlate_pair(*names))[2]
    ]
    assert_same_rows(correlate_series(series_df, series_df, series_per_tile), expected)
    upper_triangle_df = correlate_series(series_df, series_per_tile=series_per_tile)
    assert_same_rows(upper_triangle_df, [row for row in expected if row[0] < row[1]])


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark, no_broadcast):
    rng = random.Random(5)
    edges = {node: node + 1 for node in range(130)}
    edges |= {node: rng.randrange(200, 420) for node in range(200, 400)}
    edges |= {node: 0 for node in range(500, 800)} | {
        900: 901,
        901: 900,
        902: 900,
        903: 903,
    }

    def resolve_chain(node: int) -> tuple:
        for hops in range(len(edges) + 1):
            if edges.get(node, node) == node:
                return node, hops
            node = edges[node]
        return None, None

    chains_df = graph.resolve_chains(table(spark, node=edges, target=edges.values()))
    assert_same_rows(
        chains_df,
        [(node, *resolve_chain(node)) for node in edges if edges[node] != node],
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(9)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (1000, 1000),
    ]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(250)]
    components = {node: {node} for edge in edges for node in edge}
    for node, target in edges:
        merged = components[node] | components[target]
        components.update(dict.fromkeys(merged, merged))

    nodes, targets = zip(*edges)
    roots_df = graph.find_connected_components(table(spark, node=nodes, target=targets))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(roots_df, expected)


def test_calendar_join_respects_broadcast_threshold(spark, no_broadcast):
    df = table(spark, trade_date=make_dates(9))
    calendar_df = table(spark, trade_date=make_dates(5), n=range(5))
    assert not re.search(
        r"BroadcastHashJoin \[trade_date",
        get_final_plan(joins.join_calendar(df, calendar_df)),
    )
