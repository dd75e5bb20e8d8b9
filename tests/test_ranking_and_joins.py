import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from searchlens.operators.joins import fan_out_join, look_up
from searchlens.operators.merge import DuplicateKeyError, require_unique, upsert
from searchlens.operators.ranking import (
    rank_descending,
    top_n_with_totals,
    with_previous_key,
)
from tests.support import make_df, settings, collect_sorted_rows


def test_distributed_rank_matches_brute_force_rank(spark):
    rng = random.Random(2)
    values = (
        [round(rng.gauss(0, 10 ** rng.randrange(5)), 1) for _ in range(600)]
        + [0.0] * 300
        + [1e300, -1e300]
    )
    df = make_df(spark, [(value,) for value in [*values, None]], "value double")
    expected = [
        (value, 1 + sum(other > value for other in values)) for value in sorted(values)
    ]
    assert collect_sorted_rows(rank_descending(df, "value")) == [
        *expected,
        (None, None),
    ]


def test_top_n_and_totals_are_exact_with_many_rows_per_shard(spark):
    df = spark.range(60_000).withColumn("group", F.when(F.col("id") < 2, "small"))
    top_n_df = top_n_with_totals(
        df, [F.desc("id")], 3, ["group"], {"total": F.col("id")}
    )
    total = sum(range(2, 60_000))
    assert collect_sorted_rows(top_n_df, "group", "rank", "id", "total") == [
        ("small", 1, 1, 1),
        ("small", 2, 0, 1),
        *((None, rank, 60_000 - rank, total) for rank in (1, 2, 3)),
    ]


def test_previous_key_matches_window_lag(spark):
    minutes = F.pmod(F.hash("id"), F.lit(40)) * 25
    df = spark.range(200).withColumns(
        {"group": F.col("id") % 3, "at": F.timestamp_seconds(minutes * 60)}
    )
    expected_df = df.withColumn(
        "before", F.lag("id").over(Window.partitionBy("group").orderBy("at", "id"))
    )
    assert collect_sorted_rows(
        with_previous_key(df, "group", "at", "id", "before")
    ) == collect_sorted_rows(expected_df)


def test_lookup_matches_plain_join_and_splits_skewed_partition(spark, capsys):
    row_id = F.col("id")
    df = spark.range(9_000, numPartitions=8).withColumn(
        "key", F.when(row_id % 3 == 0, 0).when(row_id > 9, row_id)
    )
    key_counts_df = df.groupBy("key").count()
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_config):
        joined_df = look_up(df, key_counts_df, "key", "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(key_counts_df, "key", "left"), *joined_df.columns
        )
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_fan_out_join_matches_plain_left_join(spark):
    rng = random.Random(3)
    left_rows = [
        (key, index % 2) for key in ("hot", "cold", "alone", None) for index in range(3)
    ]
    right_keys = ["hot"] * 500 + ["cold", "unused", None]
    right_rows = [
        (key, rng.choice([1, 1, 1, None, rng.randrange(99)])) for key in right_keys
    ]
    left_df = make_df(spark, left_rows, "key string, a int")
    right_df = make_df(spark, right_rows, "key string, b int")
    assert collect_sorted_rows(
        fan_out_join(left_df, right_df, "key", lane_rows=7)
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(size).select(F.col("id").alias(name))
        for name, size in (("a", 10), ("b", 2_000))
    )
    left_df = left_df.withColumn("key", F.col("a") >= 0)
    right_df = right_df.withColumn("key", F.col("b") >= 0)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        rows_per_partition = Counter(
            collect_sorted_rows(
                fan_out_join(left_df, right_df, "key", lane_rows=10).select(
                    F.spark_partition_id()
                )
            )
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_upsert_replaces_entire_rows_and_is_idempotent(spark):
    target_df = make_df(spark, [("a", 1), ("b", 2), (None, 5)], "key string, value int")
    source_df = make_df(
        spark, [("b", None), ("c", 3), (None, 6)], "key string, value int"
    )
    merged_df = upsert(target_df, source_df, ["key"])
    assert collect_sorted_rows(merged_df) == [
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", 3, "inserted"),
        (None, 6, "updated"),
    ]
    updated_target_df = merged_df.drop("action")
    assert collect_sorted_rows(
        upsert(updated_target_df, source_df, ["key"]).drop("action")
    ) == collect_sorted_rows(updated_target_df)
    assert collect_sorted_rows(upsert(target_df, source_df, ["key"], null_safe=False))[
        -2:
    ] == [(None, 5, "kept"), (None, 6, "inserted")]


def test_upsert_updates_all_target_rows_with_duplicate_key(spark):
    target_df = make_df(
        spark, [("a", 1), ("a", 2), ("b", 3), ("b", 3)], "key string, value int"
    )
    merged_df = upsert(
        target_df, make_df(spark, [("a", 9)], "key string, value int"), ["key"]
    )
    assert (
        collect_sorted_rows(merged_df)
        == [("a", 9, "updated")] * 2 + [("b", 3, "kept")] * 2
    )


def test_upsert_evolves_schema_with_new_columns(spark):
    merged_df = upsert(
        make_df(spark, [("a",)], "key string"),
        make_df(spark, [("b", 1)], "key string, extra int"),
        ["key"],
    )
    assert collect_sorted_rows(merged_df) == [("a", None, "kept"), ("b", 1, "inserted")]


def test_require_unique_rejects_duplicate_null_keys(spark):
    with pytest.raises(DuplicateKeyError):
        require_unique(
            make_df(spark, [(None, 1), (None, 2)], "key string, value int"), ["key"]
        )
