"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from plybank.catalog import JOBS
from plybank.graph.edges import MIN_EDGES_PER_TASK, pinned, pinned_on_grid
from plybank.operators.games import load_games
from plybank.operators.matching import join_summary, bitmap_prefilter
from plybank.session import overridden
from plybank.sources.scratch import materialize
from tests.support import values

# Simulate cluster-scale data: disable auto-broadcast and make hot partitions count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


def test_partially_deduplicates_and_prunes_moves_before_single_shuffle(
    spark, data_dir, executed_plan
):
    plan = executed_plan(load_games(spark, data_dir).select("winner"))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert "moves" not in plan


def test_join_summary_uses_skew_join_for_hot_key(spark, executed_plan):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(hex(id))"
    )
    with overridden(spark, LARGE_DATA_CONF):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy(df.columns).agg(F.max("count"))
        )


def test_cached_edges_are_not_reshuffled(spark, executed_plan):
    ids_df = spark.range(3 * MIN_EDGES_PER_TASK)
    edges = materialize(ids_df.selectExpr("id AS username", "id % 7 AS opponent"))
    with overridden(spark, LARGE_DATA_CONF), pinned(edges) as join_edges:
        plan = executed_plan(join_edges(spark.range(7).toDF("opponent")))
    above_cache = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in above_cache and "Exchange" not in above_cache


def test_grid_partitioned_edges_join_both_players_without_shuffle(spark, executed_plan):
    ids_df = spark.range(3 * MIN_EDGES_PER_TASK)
    edges = materialize(ids_df.selectExpr("id % 999 AS username", "id % 7 AS opponent"))
    players = spark.range(999).selectExpr("id AS username", "id AS value")
    with overridden(spark, LARGE_DATA_CONF), pinned_on_grid(
        edges, "value"
    ) as join_values:
        matched_df = join_values(players).where(
            "value = username AND opponent_value = opponent"
        )
        assert matched_df.count() == edges.count()
        plan = executed_plan(join_values(players))
    above_cache = plan.split("InMemoryRelation")[0]
    assert above_cache.count("Join") == 2 and "Exchange" not in above_cache


def test_existing_keys_are_prefiltered_before_shuffle(spark, warehouse, executed_plan):
    table = warehouse.table("keys", spark.range(0).schema, key=("id",))
    table.append(spark.range(100_000))
    incoming_df = materialize(spark.range(99_990, 100_005))
    with overridden(spark, LARGE_DATA_CONF):
        assert bitmap_prefilter(table.read(), incoming_df, table.key).count() < 20
        assert values(table.missing(incoming_df), "id") == list(range(100_000, 100_005))
        plan = executed_plan(table.missing(incoming_df))
    _, below_filter = plan.split("BroadcastHashJoin")
    assert "Exchange" not in below_filter.split("FileScan")[0]


def test_time_class_comparison_prunes_fact_table_partitions(
    spark, data_dir, executed_plan
):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(JOBS["time_class_comparison"](spark, data_dir))
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2020[^]]*time_class_id#\d+ = \w", plan
    )


@pytest.mark.parametrize(
    "name", ["pgn_sql_functions", "pgn_tag_pairs", "clock_usage", "classify_openings"]
)
def test_text_jobs_avoid_python_workers_and_nested_loop_joins(
    spark, data_dir, executed_plan, name
):
    plan = executed_plan(JOBS[name](spark, data_dir))
    assert not re.search("Python|Pandas|NestedLoop|Cartesian", plan)
