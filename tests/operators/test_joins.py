import pytest
from pyspark.sql import functions as F

from oddsmith.operators import joins
from tests.helpers import physical_plan, collect_sorted_rows


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_key_is_split_across_partitions_without_dropping_rows(
    spark, no_broadcasts, many_partitions, hot_key
):
    df = spark.range(0, 6_000, 1, 24).selectExpr(
        "id", f"if(id % 3 > 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(5_000).selectExpr("nullif(id, 1) AS key", "-id AS found")
    joined_pdf = (
        joins.join_lookup(df, lookup_df, ["key"], "left")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    expected = [
        (-7 if hot_key == "7" else -1) if i % 3 else -i if i < 5_000 else 1
        for i in range(6_000)
    ]
    assert list(joined_pdf.sort_values("id").found.fillna(1)) == expected
    assert joined_pdf.task.value_counts().max() < 6_000 / 3


def test_join_lookup_handles_empty_input(spark, no_broadcasts):
    assert joins.join_lookup(spark.range(0), spark.range(5), ["id"]).count() == 0


@pytest.mark.parametrize("max_rows", [1, 10])
def test_join_aggregates_returns_same_rows_with_and_without_broadcast(
    table, no_broadcasts, max_rows
):
    aggregates_df = table("g string, fact int", [("a", 1), (None, 2)])
    joined_df = joins.join_aggregates(
        table("g string", [("a",), ("a",), (None,)]), aggregates_df, ["g"], max_rows
    )
    assert collect_sorted_rows(joined_df) == [(None, 2), ("a", 1), ("a", 1)]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_lookup_over_row_limit_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lookup_df = spark.range(joins.BROADCAST_ROWS + 1).selectExpr(
        "id", "array_repeat(1d, 7) AS point"
    )
    lookup_df.write.parquet(f"{tmp_path}/p")
    joined_df = joins.join_lookup(
        spark.range(1_000), spark.read.parquet(f"{tmp_path}/p"), ["id"]
    )
    assert "Broadcast" not in physical_plan(joined_df) and joined_df.count() == 1_000


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in physical_plan(
        joins.join_lookup(spark.range(10**9), spark.range(5), ["id"])
    )
