"""Check that skew-resistant operators match Spark's built-ins and produce balanced partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count_distinct,
    desc,
    expr,
    grouping_id,
    spark_partition_id,
)

from kerbside.operators.columns import summarise
from kerbside.operators.constraints import count_unmatched_rows
from kerbside.operators.joins import (
    count_hot_keys,
    join_all_matches,
    join_sparse_lookup,
    join_lookup,
    join_on,
    get_stored_hot_keys,
    ensure_size_estimate,
    with_group_totals,
)
from kerbside.operators.quantiles import quantile, rank_value_counts
from kerbside.operators.ranking import top_k, with_position, with_running_totals
from kerbside.operators.subtotals import subtotals
from kerbside.planning import fits_broadcast, is_broadcastable
from kerbside.sources.scratch import materialize
from tests.comparison import assert_rows, assert_same_table, get_physical_plan
from tests.datasets import LARGE_SCALE_CONFIG, create_session

N_ROWS = 30_000


@pytest.fixture
def cluster(spark):
    return create_session(
        spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "16"}
    )


def skewed(session, hot_key="7"):
    """Create a DataFrame where a third of the rows share `hot_key` and a few have a null key."""
    key_expr = (
        f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 500 != 1 THEN id % 1000 END"
    )
    return session.range(N_ROWS, numPartitions=24).selectExpr(
        "id", f"bigint({key_expr}) AS key"
    )


def create_lookup_df(session):
    return session.range(-1, 900).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS payload"
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("hot_key", "null_safe"), [("7", False), ("NULL", True), ("950", False)]
)
def test_salted_join_matches_unsalted_join(cluster, how, hot_key, null_safe):
    df = skewed(cluster, hot_key)
    lookup_df = create_lookup_df(cluster)
    assert_same_table(
        join_lookup(df, lookup_df, ["key"], how, null_safe=null_safe),
        join_on(df, lookup_df, ["key"], how, null_safe),
    )


@pytest.mark.parametrize(
    ("hot_key", "spread_by"), [("7", "id"), ("7", None), ("NULL", None)]
)
def test_salting_distributes_hot_key_across_partitions(cluster, hot_key, spread_by):
    df = skewed(cluster, hot_key)
    lookup_df = create_lookup_df(cluster)
    assert get_max_partition_share(join_on(df, lookup_df, ["key"], "left")) > 1 / 3
    assert (
        get_max_partition_share(
            join_lookup(df, lookup_df, ["key"], spread_by=spread_by)
        )
        < 0.15
    )


def test_salting_distributes_duplicate_rows_from_single_partition(cluster):
    duplicates_df = skewed(cluster).drop("id").coalesce(1)
    assert (
        get_max_partition_share(
            join_lookup(duplicates_df, create_lookup_df(cluster), ["key"])
        )
        < 0.15
    )


def test_salting_after_shuffle_is_retry_safe(cluster):
    cluster.conf.set("spark.sql.maxPlanStringLength", "10")
    joined_df = join_lookup(
        skewed(cluster).repartition("key"), create_lookup_df(cluster), ["key"]
    )
    cluster.conf.unset("spark.sql.maxPlanStringLength")
    assert "monotonically_increasing_id" not in get_physical_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("unique_rows", [False, True])
def test_join_all_matches_distributes_high_fanout_key(cluster, unique_rows):
    df = create_lookup_df(cluster).unionAll(cluster.sql("SELECT 5000L, 0L"))
    joined_df = join_all_matches(df, skewed(cluster), ["key"], unique_rows)
    assert_same_table(
        joined_df, join_on(df, skewed(cluster), ["key"], "left", null_safe=True)
    )
    assert get_max_partition_share(joined_df) < 0.15


def test_hot_key_on_both_sides_produces_each_pair_once(cluster):
    left_df = skewed(cluster, "NULL").where("id < 900")
    right_df = left_df.selectExpr("key", "id AS other").coalesce(2)
    assert_same_table(
        join_all_matches(left_df, right_df, ["key"]),
        join_on(left_df, right_df, ["key"], "left", True),
    )


def test_mismatched_join_key_types_raise_type_error(cluster):
    lookup_df = create_lookup_df(cluster).selectExpr("int(key) AS key")
    with pytest.raises(TypeError):
        join_lookup(skewed(cluster), lookup_df, ["key"])


def test_broadcasts_only_tables_within_threshold(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"})
    large_df = session.range(1_000_000).selectExpr("id AS key")
    assert "Broadcast" in get_physical_plan(
        join_lookup(skewed(session), create_lookup_df(session), ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(skewed(session), large_df, ["key"])
    )

    small_df = large_df.where("key < 10")
    assert not fits_broadcast(small_df)
    assert fits_broadcast(ensure_size_estimate(small_df))


@pytest.mark.parametrize(
    ("n_rows", "name"), [(3_000_000, "'Ana'"), (9000, "repeat('x', 2000)")]
)
def test_large_highly_compressed_tables_are_not_broadcast(spark, n_rows, name):
    duplicates_df = materialize(
        spark.range(n_rows).selectExpr("7L AS key", f"{name} AS name")
    )
    rides_df = spark.range(2_000_000).selectExpr("id AS key")
    assert is_broadcastable(duplicates_df) and not fits_broadcast(duplicates_df)
    for join in (join_lookup, join_all_matches):
        assert "SortMergeJoin" in get_physical_plan(
            join(rides_df, duplicates_df, ["key"])
        )


@pytest.mark.parametrize("null_safe", [False, True])
def test_sparse_lookup_shuffles_only_candidate_matches(cluster, null_safe):
    df = skewed(cluster)
    lookup_df = create_lookup_df(cluster).where("key % 50 = 0 OR key IS NULL")
    joined_df = join_sparse_lookup(df, lookup_df, ["key"], null_safe)
    assert_same_table(joined_df, join_on(df, lookup_df, ["key"], "left", null_safe))
    # The first 16 partitions contain the shuffled rows.
    assert joined_df.where(spark_partition_id() < 16).count() < 0.05 * N_ROWS


def test_unmatched_rows_are_counted_without_a_join(spark):
    left_df = skewed(spark).where("id < 3000")
    right_df = (
        skewed(spark, "NULL")
        .where("id < 600")
        .selectExpr("key", "nullif(id % 4, 0) AS name")
    )
    count_df = count_unmatched_rows(left_df, right_df, ["key"])
    assert "Join" not in get_physical_plan(count_df)
    joined_df = join_on(left_df, right_df, ["key"], "left", null_safe=True)
    assert_rows(count_df, [(joined_df.where("name IS NULL").count(),)])


@pytest.mark.parametrize("by", [[], ["key"]])
def test_distributed_running_totals_match_window_sums(cluster, by):
    df = skewed(cluster).withColumn("amount", expr("id % 11 - 5"))
    order_by = [desc("amount"), asc("id")]
    window = Window.partitionBy(*by)
    expected = df.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy(*order_by)),
            "overall_amount": F.sum("amount").over(window),
        }
    )
    assert_same_table(with_running_totals(df, ["amount"], order_by, by), expected)


def test_global_row_numbering_avoids_single_partition(cluster):
    numbered_df = with_position(skewed(cluster), ["key", "id"])
    assert get_max_partition_share(numbered_df.where("position > 0")) < 0.1


def test_top_k_drops_rows_before_the_shuffle(spark):
    top_k_df = top_k(skewed(spark), 2, [desc("id")], ["key"])
    assert "Partial" in get_physical_plan(top_k_df).split("Exchange")[1]
    assert_rows(top_k_df.where("key = 7"), [(29997, 7, 1), (29994, 7, 2)])


def test_group_totals_match_window_sums(cluster):
    df = skewed(cluster, "NULL")
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_table(with_group_totals(df, ["key"], total="sum(id)"), expected)


@pytest.mark.parametrize("probability", [0, 0.1, 0.25, 0.5, 1])
def test_quantiles_match_numpy(large_scale, probability):
    df = large_scale.range(1, 400).selectExpr(
        "int(log2(id)) AS key", "id * 37 % 50 / 7 AS value"
    )
    ranked_df = rank_value_counts(
        summarise(df, ["key", "value"], n="count(*)"), ["key"]
    )
    values_by_key = df.toPandas().groupby("key")["value"]
    assert_rows(
        summarise(ranked_df, ["key"], found=quantile(probability)),
        [(key, float(np.quantile(group, probability))) for key, group in values_by_key],
    )


def test_subtotals_match_cube_with_distinct_count(spark):
    df = spark.range(3000).selectExpr(
        "id % 97 AS who",
        "nullif(id % 5, 0) AS a",
        "id DIV 700 AS b",
        "id % 97 % 2 AS trait",
        "id",
    )
    expected = df.cube("a", "b", "trait").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("id").alias("id"),
        count_distinct("who").alias("n_distinct"),
    )
    actual = subtotals(df, "who", [["a", "b"], ["b"]], ["id"], traits=["trait"])
    assert_same_table(actual, expected.select(*actual.columns))


def test_merging_counts_does_not_mark_cold_keys_as_hot(cluster):
    high_cardinality_df = cluster.range(1_000_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    previous_counts = materialize(count_hot_keys(high_cardinality_df, ["key"]))
    df = skewed(cluster)
    lookup_df = create_lookup_df(cluster)
    merged_counts = materialize(count_hot_keys(df, ["key"], previous_counts))

    joined_df = join_lookup(
        df, lookup_df, ["key"], hot=get_stored_hot_keys(merged_counts, "key")
    )
    assert_same_table(joined_df, join_on(df, lookup_df, ["key"], "left"))
    assert_rows(merged_counts.where("_key_hash IS NULL").select("_pieces"), [(0,)])
    hot_key_row = merged_counts.where("_key_hash = xxhash64(7L)").first()
    assert hot_key_row["_pieces"] == pytest.approx(3333, rel=0.05)


def test_join_tolerates_stored_salt_buckets_for_cold_keys(cluster):
    stored_counts = cluster.sql(
        """SELECT * FROM VALUES ('key', xxhash64(7L), 1, 3333), ('key', NULL, 2, 6666)
           AS counts(key_column, _key_hash, n, _pieces)"""
    )
    df = skewed(cluster)
    lookup_df = create_lookup_df(cluster)
    joined_df = join_lookup(
        df, lookup_df, ["key"], hot=get_stored_hot_keys(stored_counts, "key")
    )
    assert_same_table(joined_df, join_on(df, lookup_df, ["key"], "left"))
