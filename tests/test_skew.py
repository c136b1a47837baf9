"""Tests for the join and ranking operators that distribute hot keys and large groups across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from riskloom.operators import joins
from riskloom.operators.joins import lookup_join
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.ranking import with_running_totals, with_position
from tests.support import assert_rows_equal, collect_column, get_physical_plan, table


def largest_partition_share(df) -> float:
    sizes = Counter(
        collect_column(df.withColumn("part", spark_partition_id()).checkpoint(), "part")
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third hot key, one third null keys, and some unmatched keys."""
    key_expr = "case id % 3 when 0 then 'hot' when 1 then null else string(id % 500) end as key"
    return spark.range(9000, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def keyed(spark):
    return table(
        spark,
        [("hot", -1), *((str(n), n) for n in range(400))],
        "key string, value int",
    )


def test_lookup_table_is_broadcast_only_within_size_limit(facts, keyed, monkeypatch):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(facts, keyed, "key"))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100_000)
    wide_df = keyed.withColumn("note", repeat("key", 200))
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(facts, wide_df, "key")
    )


def test_salted_join_matches_unsalted_join_and_reduces_skew(
    facts, keyed, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    salted_df = lookup_join(facts, keyed, "key")
    unsalted_df = facts.join(keyed, "key", "left")
    assert_rows_equal(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.2
        < 1 / 3
        < largest_partition_share(unsalted_df)
    )


def test_running_totals_match_python_reference(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaabc"), n, rng.randrange(4)) for n in rng.sample(range(999), 100)
    ]
    expected = [
        (
            *row,
            sum(w for group, n, w in rows if group == row[0] and n < row[1]),
            sum(w for group, _, w in rows if group == row[0]),
        )
        for row in rows
    ]
    totals_df = with_running_totals(
        table(spark, rows, "g string, n int, w int"), ["g"], ["n"], ["w"]
    )
    assert_rows_equal(totals_df.select("g", "n", "w", "w_before", "w_total"), expected)


def test_ranking_distributes_single_group_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    ranked_df = with_position(spark.range(300).withColumn("g", lit(0)), ["g"], ["id"])
    assert ranked_df.filter("position = id").count() == 300
    assert largest_partition_share(ranked_df) < 1 / 3


@pytest.mark.parametrize("wanted", [[], [0, 14, 15, 149, 150]])
def test_with_position_returns_requested_positions_per_group(
    spark, as_if_large, wanted
):
    df = spark.range(300).withColumn("g", col("id") % 2)
    expected = [
        (2 * position + g, g, position)
        for position in wanted
        if position < 150
        for g in (0, 1)
    ]
    assert_rows_equal(with_position(df, ["g"], ["id"], only=wanted), expected)


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.gauss(0, 1e6), rng.choice([0, 0, 0, 1, 7]), None, None) for _ in range(81)
    ]
    df = table(
        spark,
        [*rows, (None, None, 5.0, None)],
        "a double, b int, one double, none double",
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    quantiles = exact_quantiles(df, df.columns, probabilities)
    for column, values in zip("ab", zip(*rows)):
        assert quantiles[column] == pytest.approx(np.quantile(values, probabilities))
    assert quantiles["one"] == [5.0] * 6 and quantiles["none"] == [None] * 6
