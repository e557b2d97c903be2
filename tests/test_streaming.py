"""Tests that streaming jobs and merges are unaffected by batching, ordering, duplicates and restarts."""

from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clustermill import Model
from clustermill.operators.rescans import MergedPoints
from clustermill.operators.sampling import weighted_sample
from clustermill.session import configured, create_small_df
from clustermill.sources.tables import LINES_SCHEMA
from clustermill.sources.versioned import VersionedFolder
from clustermill.streaming import learning, monitors
from clustermill.streaming.loading import LoadLines
from clustermill.streaming.replay import replay
from tests.helpers import make_points_df

SCAN_SCHEMA = "scan_id bigint, point_id bigint, station string, scanned_at timestamp, features array<double>"
MODEL = Model.of([[0], [10], [1000]])
MARCH = datetime(2025, 3, 1, 23, tzinfo=UTC)
JUNE = datetime(2025, 6, 1, tzinfo=UTC)

FIRST_BATCH = [
    (5, 1, "a", JUNE, [1.0]),
    (5, 1, "a", JUNE, [1.0]),
    (6, 2, "a", JUNE, [12.0]),
]
# Includes a duplicate from the first batch, a scan three months late, a null timestamp and invalid rows.
SECOND_BATCH = [
    (5, 1, "a", JUNE, [1.0]),
    (7, 1, "A", MARCH, [9.0]),
    (8, 2, "a", JUNE, [3.0]),
    (9, 2, "a", None, [10.0]),
    (10, None, None, JUNE, [-4.0]),
    (11, 1, "a", JUNE, [float("nan")]),
]


def run_with_crash_recovery(spark, make_job, input_dir, schema, batches):
    """Run a new job for each batch. The first job fails after writing but before Spark commits."""
    stream_df = None
    for batch_index, rows in enumerate(batches):
        create_small_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        stream_df = stream_df or spark.readStream.schema(schema).parquet(str(input_dir))
        job = make_job()
        with configured(spark, {"spark.sql.shuffle.partitions": "4"}):
            if batch_index > 0:
                job.start(stream_df).awaitTermination()
                continue
            job.write = fail_after_write(job.write)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.start(stream_df).awaitTermination()
    return job


def fail_after_write(write_fn):
    def write_then_fail(batch_df, batch_id):
        write_fn(batch_df, batch_id)
        raise RuntimeError("power cut")

    return write_then_fail


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job_class, *args):
        make_job = partial(job_class, spark, f"{tmp_path}/job", *args)
        job = run_with_crash_recovery(
            spark, make_job, tmp_path / "in", SCAN_SCHEMA, [FIRST_BATCH, SECOND_BATCH]
        )
        return sorted(job.result().collect())

    return run_job


def test_each_scan_is_assigned_exactly_once(result_of):
    assert result_of(monitors.AssignScans, MODEL) == [
        (5, 0, 1),
        (6, 1, 2),
        (7, 1, 1),
        (8, 0, 3),
        (9, 1, 0),
        (10, 0, 4),
        (11, -1, None),
    ]


def test_station_bounds_track_min_and_max_across_batches(result_of):
    assert result_of(monitors.StationBounds, 1) == [("A", 0, 9, 9), ("a", 0, 1, 12)]


def test_daily_cost_counts_late_scans_by_event_date(result_of):
    assert result_of(monitors.DailyCost, MODEL) == [
        (date(2025, 3, 1), "A", 1, 1, 1),
        (date(2025, 6, 1), "a", 3, pytest.approx(14 / 3), 9),
    ]


def test_centroid_means_deduplicate_scans(result_of):
    assert result_of(monitors.CentroidMeans, MODEL) == [
        (0, 3, [0], 0),
        (1, 3, [pytest.approx(31 / 3)], pytest.approx(1 / 3)),
    ]


def test_older_scan_does_not_overwrite_latest(result_of):
    assert result_of(monitors.LatestCluster, MODEL) == [(1, 5, 0, 2), (2, 8, 0, 2)]


def test_label_counts_are_queryable_with_sql(spark, result_of):
    labels_df = create_small_df(
        spark, [(1, ""), (2, None)], "point_id bigint, label string"
    )
    assert result_of(monitors.LabelCounts, MODEL, labels_df) == [(0, "", 1), (1, "", 1)]
    assert spark.sql("SELECT sum(quantity) FROM scan_label_counts").first()[0] == 2


def test_online_centroids_equal_mean_of_assigned_scans(result_of):
    assert result_of(learning.OnlineKMeans, MODEL) == [
        (0, [pytest.approx(0)], 3, 6),
        (1, [pytest.approx(31 / 3)], 3, 6),
        (2, [1000], 0, 6),
    ]


def test_streaming_sample_matches_batch_sample(spark, result_of):
    weights = [(5, 1.0), (6, 4.0), (7, 1.0), (8, 9.0), (9, 0.0), (10, 16.0)]
    weights_df = create_small_df(spark, weights, "scan_id bigint, weight double")
    batch_sample = sorted(
        weighted_sample(weights_df, "weight", 2, row_id="scan_id").collect()
    )
    assert [
        row[:3] for row in result_of(learning.SeedCandidates, MODEL, 2)
    ] == batch_sample


def test_watermark_evicts_old_state_and_still_drops_duplicates(spark, tmp_path):
    schema = f"{SCAN_SCHEMA}, received_at timestamp"
    input_dir = f"{tmp_path}/in"
    early_scan = (1, 1, "a", MARCH, [1.0], MARCH)
    late_scan = (2, 1, "a", MARCH, [3.0], JUNE)
    job = monitors.DailyCost(spark, f"{tmp_path}/job", MODEL, max_disorder="1 day")
    for rows in (
        [early_scan, late_scan],
        [early_scan, late_scan, (3, 1, "a", MARCH, [2.0], JUNE)],
    ):
        create_small_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        with configured(spark, {"spark.sql.shuffle.partitions": "4"}):
            query = job.start(spark.readStream.schema(schema).parquet(input_dir))
        query.awaitTermination()
    assert job.result().collect() == [
        (date(2025, 3, 1), "a", 3, pytest.approx(14 / 3), 9)
    ]
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 2


def test_replay_streams_multi_file_table_in_place_exactly_once(spark, tmp_path):
    table_path = f"{tmp_path}/scans"
    job = monitors.AssignScans(spark, f"{tmp_path}/job", MODEL)
    for rows in (FIRST_BATCH, SECOND_BATCH[:3], SECOND_BATCH[3:]):
        create_small_df(spark, rows, SCAN_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(table_path)
    for _ in range(2):
        result_df = replay(table_path, SCAN_SCHEMA, "scan_id", job)
        assert sorted(row.scan_id for row in result_df.collect()) == list(range(5, 12))
    assert len(job.table.current()) == 3
    assert {path.name for path in (tmp_path / "job").iterdir()} == {
        "checkpoint",
        "table",
    }
    state_partitions = list((tmp_path / "job/checkpoint/state/0").glob("[0-9]*"))
    assert len(state_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_labels_are_not_reread_or_reshuffled_per_batch(spark, tmp_path, capsys):
    spark.range(50).selectExpr("id AS point_id", "'x' AS label").write.parquet(
        f"{tmp_path}/labels"
    )
    labels_df = spark.read.parquet(f"{tmp_path}/labels")
    job = monitors.LabelCounts(spark, f"{tmp_path}/job", MODEL, labels_df)
    spark.range(9).toDF("point_id").join(job.labels.hint("merge"), "point_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "parquet" not in plan


def test_lines_are_deduplicated_and_counted(spark, tmp_path):
    # The malformed line is synthetic test data.
    first_batch = [("f", 1, "1,a"), ("f", 4, "oops"), ("g", 1, "")]
    second_batch = [("f", 1, "1,a"), ("f", 2, "1,a"), ("f", 4, "oops")]
    make_job = partial(LoadLines, spark, f"{tmp_path}/job", 1)
    job = run_with_crash_recovery(
        spark, make_job, tmp_path / "in", LINES_SCHEMA, [first_batch, second_batch]
    )
    assert sorted(job.result().collect()) == [("f", 2, 0, 1, 4), ("g", 0, 1, 0, 1)]
    assert sorted(job.points.read().collect()) == [
        ("f", 1, [1], "a"),
        ("f", 2, [1], "a"),
    ]
    assert job.quarantine.read().collect() == [("f", 4, 1, "field_count", None, "oops")]


@pytest.mark.parametrize(
    "batches",
    [
        (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH),
        (SECOND_BATCH, FIRST_BATCH, SECOND_BATCH),
    ],
)
def test_merges_are_commutative_and_idempotent(spark, tmp_path, batches):
    target = MergedPoints(spark, tmp_path, 1)
    target.reset(make_points_df(spark, [50, 51, None]))
    for rows in batches:
        target.merge(create_small_df(spark, rows, SCAN_SCHEMA))
    assert sorted(target.read().collect()) == [
        (0, [50], None, "kept"),
        (1, [1], 5, "updated"),
        (2, [3], 8, "inserted"),
    ]
    assert spark.read.parquet(VersionedFolder(spark, tmp_path).latest()).isEmpty()
