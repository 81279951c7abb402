"""Tests that skew-aware operators match their standard equivalents and split hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift.operators.quantiles import exact_quantiles
from starsift.operators.ranking import greatest_per_group, top_per_group
from starsift.operators.running import running_min, running_sum, with_preceding
from starsift.operators.skew import skew_join, find_hot_keys, join_on, compute_salt
from tests.compare import assert_same_rows
from tests.plans import get_max_partition_fraction, get_physical_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")


def make_skewed_df(spark, hot_key="0", position="id"):
    """Build a DataFrame in which half of the rows have the hot key."""
    key_expr = f"if(id % 2 = 0, {hot_key}, id % 101) AS key"
    return spark.range(6000, numPartitions=16).selectExpr(
        key_expr, f"{position} AS position", "id % 4 AS amount"
    )


def test_find_hot_keys_returns_only_keys_above_skew_threshold(spark):
    assert list(find_hot_keys(make_skewed_df(spark), ["key"]).pieces.values()) == [17]
    assert not find_hot_keys(make_skewed_df(spark), ["position"])


def test_salt_is_deterministic_on_retry_despite_row_order_and_float_error(spark):
    original_df = make_skewed_df(spark).withColumn("mean", F.lit(0.3))
    retry_df = (
        make_skewed_df(spark)
        .sortWithinPartitions(F.desc("position"))
        .withColumn("mean", F.lit(0.1 + 0.2))
    )
    salts = [
        df.select("position", compute_salt(df, F.lit(17))).collect()
        for df in (original_df, retry_df)
    ]
    assert_same_rows(*salts)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("hot_key", "match_null"), [("0", False), ("NULL", False), ("NULL", True)]
)
def test_skew_join_matches_unsalted_join(spark, how, hot_key, match_null):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.sql(
        "VALUES (0, 'a'), (0, 'b'), (NULL, 'c'), (7, 'd'), (500, 'e') AS t(key, label)"
    )
    expected_df = join_on(df, lookup_df, ["key"], how, match_null=match_null)
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how, match_null=match_null),
        expected_df.collect(),
    )


@pytest.mark.parametrize("position", ["id", "0"], ids=["distinct rows", "copies"])
def test_skew_join_distributes_hot_key_across_partitions(spark, position):
    df = make_skewed_df(spark, position=position)
    counts_df = df.groupBy("key").count()
    assert get_max_partition_fraction(df.join(counts_df, "key")) > 0.5
    assert get_max_partition_fraction(skew_join(df, counts_df, ["key"])) < 0.3


def test_skew_join_rejects_outer_joins_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(make_skewed_df(spark), make_skewed_df(spark), ["key"], "full")


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize(
    "position",
    ["-id", "id % 50", "if(id % 10 < 8, 7, id)"],
    ids=["distinct", "ties", "one tie"],
)
def test_running_aggregates_match_window_functions_without_partition_skew(
    spark, hot_key, position
):
    df = make_skewed_df(spark, hot_key, position)
    aggregates = {
        "total": running_sum(F.col("amount")),
        "least": running_min(F.hash("position")),
    }
    running_df = with_preceding(df, ["key"], F.col("position"), aggregates)
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", F.sum("amount").over(window), F.min(F.hash("position")).over(window)
    )
    assert_same_rows(running_df, expected_df.collect())
    assert get_max_partition_fraction(running_df) < 0.3


def test_exact_quantiles_match_numpy(spark):
    df = make_skewed_df(spark, "NULL", "if(id % 7 = 0, NULL, sin(id % 900))")
    values_by_key = {}
    for key, position, _ in df.filter("position IS NOT NULL").collect():
        values_by_key.setdefault(key, []).append(position)
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    expected = [
        (
            key,
            len(group),
            float(np.mean(group)),
            *np.quantile(group, list(probabilities.values())).tolist(),
        )
        for key, group in values_by_key.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "position", probabilities), expected)


def test_ranking_operators_reduce_rows_before_shuffle(spark):
    top_plan = get_physical_plan(
        top_per_group(make_skewed_df(spark), ["key"], [F.desc("position")], 3)
    )
    assert "WindowGroupLimit" in top_plan.split("Exchange")[-1]
    greatest_plan = get_physical_plan(
        greatest_per_group(make_skewed_df(spark), ["key"], ["position", "amount"])
    )
    assert "partial_max" in greatest_plan.split("Exchange")[-1]
