"""Tests for operator scalability on large, skewed inputs: query plans, salting and size checks."""

import re
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from clustermill import session
from clustermill.operators import profiling, sampling, skew
from clustermill.plans import assigning, features, files, scoring
from clustermill.session import configured, persisted
from clustermill.sources import lines as text
from clustermill.sources.tables import read_table
from tests.helpers import assert_same_rows

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 7 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 > 1 THEN int(id) END AS key"
    return spark.range(20_000).selectExpr("id AS point_id", key_expr)


@pytest.mark.parametrize(
    "job",
    [
        assigning.assign_clusters,
        assigning.assignment_margins,
        assigning.cluster_map_projection,
    ],
)
def test_assignment_is_single_codegen_stage_with_column_pruning(
    spark, data_dir, explain, job
):
    df = job(spark, data_dir)
    plan = explain(df, "formatted")
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan
    (max_method_bytes,) = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert int(max_method_bytes) < MAX_JIT_METHOD_BYTES


def test_vector_add_uses_predicate_pushdown_and_partial_aggregation(
    spark, data_dir, explain
):
    plan = explain(features.vector_add(spark, data_dir), "formatted")
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(lot_id\)", plan)
        and "partial_sum" in plan
    )


def test_with_group_totals_spreads_hot_key_across_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        with_totals_df = skew.with_group_totals(
            skewed, ["key"], "point_id", "max(point_id) AS last"
        )
        partition_sizes_df = (
            with_totals_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in partition_sizes_df.collect()) < 5_000
    window_expr = "max(point_id) OVER (PARTITION BY key) AS last"
    assert_same_rows(
        with_totals_df, skewed.dropna().selectExpr("key", "point_id", window_expr)
    )


@pytest.mark.parametrize(
    "job", [scoring.silhouette_samples, scoring.cluster_similarity]
)
def test_pairwise_scores_avoid_cross_join(spark, data_dir, explain, job):
    plan = explain(job(spark, data_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("salt_size", [20, 10**9])
def test_rescans_are_shuffled_only_for_the_join(
    spark, data_dir, explain, monkeypatch, salt_size
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", salt_size)
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        distances_df = features.vector_distance(spark, data_dir)
        plan = explain(distances_df)
    assert "SortAggregate" not in plan and plan.count("Exchange") == 2
    assert distances_df.columns == ["scan_id", "point_id", "sqeuclidean", "euclidean"]
    assert distances_df.count() == distances_df.select("scan_id").distinct().count()


@pytest.mark.parametrize("size", [1, 40, 3_000, 6_000])
def test_take_first_draws_returns_smallest_keys_across_partitions(spark, size):
    keyed_df = spark.range(5_000, numPartitions=9).selectExpr(
        "id", "double(hash(id) % 999) draw_key"
    )
    sampled_rows = sorted(sampling.take_first_draws(keyed_df, "id", size).collect())
    assert [row[1:] for row in sampled_rows] == keyed_df.orderBy(
        "draw_key", "id"
    ).collect()[:size]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    lookup_df = spark.range(15_000).selectExpr("id AS key", "id * 2 AS value")
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skew.salted_join(skewed, lookup_df, ["key"], "point_id", how)
        with_partition_ids = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toArrow()
    assert_same_rows(
        with_partition_ids.drop_columns("task"), skewed.join(lookup_df, "key", how)
    )
    assert with_partition_ids.to_pandas().task.value_counts(normalize=True).max() < 0.25


def test_summary_is_broadcast_only_below_size_threshold(
    spark, skewed, explain, monkeypatch
):
    summary_df = skewed.groupBy("key").count()
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        broadcast_join_df = skew.join_summary(skewed, summary_df, ["key"], 2)
        monkeypatch.setattr(session, "MAX_SHARED_VALUES", 1000)
        shuffle_join_df = skew.join_summary(skewed, summary_df, ["key"], 2)
        assert "Broadcast" in explain(broadcast_join_df) and "Broadcast" not in explain(
            shuffle_join_df
        )
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_percentile_rank_error_is_bounded_with_uneven_partitions(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TASKS_PER_SKETCH", 2)
    ids_df = spark.range(150_000, numPartitions=2).union(
        spark.range(150_000, 200_000, 1, 5)
    )
    values_df = ids_df.selectExpr("id % 2 AS key", "double(id DIV 2) AS value")
    estimates = profiling.approximate_percentiles(
        values_df, "key", "value", [1, 50, 90, 100]
    ).collect()
    assert len(estimates) == 8 and {row.n_points for row in estimates} == {100_000}
    assert all(abs(row.estimate - 1_000 * row.pct) <= 51 for row in estimates)


def test_top_n_per_group_handles_hot_key(skewed):
    top_df = skew.top_n_per_group(skewed.where("key <= 7"), "key", ["point_id"], 2)
    assert sorted(top_df.collect()) == [(0, 7, 1), (2, 7, 2), (3, 3, 1), (5, 5, 1)]


def test_persisted_unpersists_only_dataframes_it_cached(spark):
    uncached_df = spark.range(5)
    precached_df = spark.range(6).cache()
    with persisted(uncached_df), persisted(precached_df):
        assert uncached_df.storageLevel != StorageLevel.NONE
    assert uncached_df.storageLevel == StorageLevel.NONE != precached_df.storageLevel
    precached_df.unpersist()


def test_non_local_master_requires_checkpoint_dir(spark):
    assert session.make_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
