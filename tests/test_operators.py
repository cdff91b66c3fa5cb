"""Tests for the reusable operators, compared with simple single-task implementations."""

import random
import statistics

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, spark_settings
from voltledger.operators import checks, components
from voltledger.operators.intervals import sum_into_blocks, unpack_blocks
from voltledger.operators.joins import join_lookup
from voltledger.operators.medians import aggregate_with_median
from voltledger.operators.ordered import (
    OrderedGroups,
    count_before,
    lead_value,
    max_before,
    lag_value,
    sum_before,
    total,
)
from voltledger.operators.picking import top_per_key
from voltledger.operators.sizing import fits_broadcast

MEASURES = {
    "position": count_before(),
    "running": sum_before("value"),
    "highest": max_before("value"),
    "overall": total("value"),
    "last": lag_value("struct(value)"),
    "next": lead_value("name"),
}


@pytest.fixture
def skewed(spark):
    """Half the rows have key 0, and most of those share a time. Keys and values can be null."""
    return spark.range(4000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 97 END AS key",
        "if(id % 8 = 0, id % 50, 25) AS time",
        "concat(if(id % 3 = 0, '😀', '～'), id) AS name",
        "nullif(pmod(hash(id), 100), 7) AS value",
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_groups_match_plain_window(skewed, keys):
    split_groups = OrderedGroups.sample(skewed, keys, ["time", "name"])
    assert len(split_groups.cuts) >= 6
    unsplit_groups = OrderedGroups(keys, ["time", "name"])
    assert sorted(
        split_groups.scan(skewed, **MEASURES).collect(), key=lambda row: row.name
    ) == sorted(
        unsplit_groups.scan(skewed, **MEASURES).collect(), key=lambda row: row.name
    )


@pytest.mark.usefixtures("as_at_scale")
def test_hot_key_is_sorted_across_multiple_tasks(spark, skewed):
    groups = OrderedGroups.sample(skewed, ["key"], ["time", "name"])
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with spark_settings(spark, settings):
        ranked_df = groups.scan(skewed, position=count_before()).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_ids = [row.task for row in ranked_df.collect() if row.key == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_many_range_boundaries_are_constant_folded(spark, capsys):
    groups = OrderedGroups(
        [], ["id"], [(0, boundary) for boundary in range(0, 200_000, 25)]
    )
    ranked_df = groups.scan(spark.range(200_000), position=count_before())
    ranked_df.explain()
    assert "from_json" not in capsys.readouterr().out
    assert ranked_df.filter("position = id").count() == 200_000


def test_small_groups_are_not_split(skewed):
    assert not OrderedGroups.sample(skewed, ["key"], ["time", "name"]).cuts


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("bounded", [True, False], ids=["whole", "chunked"])
def test_medians_are_exact(skewed, bounded):
    values_by_key = {}
    for row in skewed.collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    result_df = aggregate_with_median(
        skewed, ["key"], "value", bounded, rows=("sum", "1")
    )
    assert {row.key: (row.median, row.rows) for row in result_df.collect()} == {
        key: (
            statistics.median(value for value in values if value is not None),
            len(values),
        )
        for key, values in values_by_key.items()
    }


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = skewed.filter("key < 50").groupBy("key").count()
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], "name", how),
        skewed.join(lookup_df, "key", how),
    )


def test_top_per_key_limits_rows_before_shuffle(skewed, capsys):
    top_df = top_per_key(skewed.filter("key = 0"), ["key"], ["time DESC", "name"], 2)
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert collect_sorted_rows(top_df, "place", "time") == [(1, 48), (2, 48)]


def test_spans_are_prorated_by_overlap_seconds(spark):
    rng = random.Random(1)
    starts = [rng.randrange(-400_000, 400_000, 50) for _ in range(60)]
    spans = [
        ("k", start, start + rng.choice([1, 900, 5000, 400_000]), 12.0, 1, 1)
        for start in starts
    ]
    expected = {}
    for _, start, end, amount, _, _ in spans:
        for interval in range(start // 900, (end - 1) // 900 + 1):
            overlap_seconds = len(
                range(max(start, interval * 900), min(end, interval * 900 + 900))
            )
            increments = (
                amount * overlap_seconds / (end - start),
                1,
                interval == start // 900,
            )
            expected[interval] = tuple(
                map(sum, zip(expected.get(interval, (0, 0, 0)), increments))
            )
    schema = "key STRING, span_start LONG, span_end LONG, amount DOUBLE, present LONG, began LONG"
    blocks_df = sum_into_blocks(
        spark.createDataFrame(spans, schema),
        ["key"],
        divided=["amount"],
        repeated=["present"],
        opening=["began"],
    )
    actual = collect_sorted_rows(
        unpack_blocks(blocks_df), "interval_start", "amount", "present", "began"
    )
    assert actual == [
        pytest.approx((interval * 900, *sums))
        for interval, sums in sorted(expected.items())
    ]


@pytest.mark.parametrize(
    "limit, fits",
    [
        ("8192", True),
        ("8191b", False),
        ("8k", True),
        ("7KB", False),
        ("1g", True),
        ("-1", False),
    ],
)
def test_fits_broadcast_respects_threshold_in_any_unit(spark, limit, fits):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark.range(1024)) == fits


@pytest.mark.parametrize("edges_per_task", [10, components.EDGES_PER_TASK])
def test_connected_components_merges_long_chains_across_batches(spark, edges_per_task):
    node_ids = random.Random(2).sample(range(1000), 150)
    chain, star = node_ids[:90], node_ids[90:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        (chain[5], chain[4]),
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        edges_df = spark.createDataFrame(edges, "a LONG, b LONG")
        components_df = components.connected_components(edges_df, edges_per_task)
    assert collect_sorted_rows(components_df, "node", "root") == sorted(
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    )


def test_checks_apply_to_any_table_and_only_not_null_rejects_nulls(spark):
    rows = [(1, 0.0), (1, 1.0), (1, -0.5), (2, 1.5), (None, None), (None, 0.5)]
    df = spark.createDataFrame(rows, "id INT, `the share` DOUBLE")
    assert collect_sorted_rows(
        checks.find_violations(df, checks.unique("id")), "id", "copies"
    ) == [(1, 3)]
    assert collect_sorted_rows(
        checks.find_violations(df, checks.between("the share", 0, 1)), "id"
    ) == [1, 2]
    results_df = checks.run_checks(
        df,
        [
            checks.not_null("id"),
            checks.unique("id"),
            checks.non_negative("the share"),
            checks.between("the share", 0, 1),
            checks.expression("id > `the share`"),
        ],
        "it's a table",
    )
    assert set(collect_sorted_rows(results_df, "model")) == {"it's a table"}
    assert collect_sorted_rows(results_df, "check_name", "column_name", "failures") == [
        ("between", "the share", 2),
        ("expression", "", 1),
        ("non_negative", "the share", 1),
        ("not_null", "id", 2),
        ("unique", "id", 1),
    ]
