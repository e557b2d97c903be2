"""Check each job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from clustermill.plans import (
    assigning,
    assigning_sql,
    customers,
    customers_sql,
    describing,
    describing_sql,
    features,
    features_sql,
    files,
    files_sql,
    fitting,
    fitting_sql,
    scoring,
    scoring_sql,
    searching,
    searching_sql,
    seeding,
    seeding_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows

SQL_BY_JOB = {
    features.split_labels: features_sql.SPLIT_LABELS,
    features.feature_column: features_sql.FEATURE_COLUMN,
    features.lookup_point: features_sql.LOOKUP_POINT,
    features.point_integrity_report: features_sql.POINT_INTEGRITY_REPORT,
    features.vector_distance: features_sql.VECTOR_DISTANCE,
    features.vector_subtract: features_sql.VECTOR_SUBTRACT,
    features.vector_divide: features_sql.VECTOR_DIVIDE,
    features.vector_add: features_sql.VECTOR_ADD,
    features.vector_scale: features_sql.VECTOR_SCALE,
    features.merge_rescans: features_sql.MERGE_RESCANS,
    features.feature_bounds: features_sql.FEATURE_BOUNDS,
    features.minmax_normalize: features_sql.MINMAX_NORMALIZE,
    features.feature_histogram: features_sql.FEATURE_HISTOGRAM,
    features.feature_histogram_by_class: features_sql.FEATURE_HISTOGRAM_BY_CLASS,
    files.read_points: files_sql.READ_POINTS,
    files.index_rows: files_sql.INDEX_ROWS,
    files.distinct_labels: files_sql.DISTINCT_LABELS,
    files.rejected_lines: files_sql.REJECTED_LINES,
    files.load_bean_files: files_sql.LOAD_BEAN_FILES,
    files.load_flower_files: files_sql.LOAD_FLOWER_FILES,
    files.bean_feature_distributions: files_sql.BEAN_FEATURE_DISTRIBUTIONS,
    files.export_cluster_files: files_sql.EXPORT_CLUSTER_FILES,
    seeding.seed_weights: seeding_sql.SEED_WEIGHTS,
    assigning.assign_clusters: assigning_sql.ASSIGN_CLUSTERS,
    assigning.assign_incomplete_points: assigning_sql.ASSIGN_INCOMPLETE_POINTS,
    assigning.assignment_margins: assigning_sql.ASSIGNMENT_MARGINS,
    assigning.cluster_sizes: assigning_sql.CLUSTER_SIZES,
    assigning.clustering_cost: assigning_sql.CLUSTERING_COST,
    assigning.lot_cluster_mix: assigning_sql.LOT_CLUSTER_MIX,
    assigning.centroid_drift_weekly: assigning_sql.CENTROID_DRIFT_WEEKLY,
    fitting.kmeans_embeddings: fitting_sql.KMEANS_EMBEDDINGS,
    fitting.kmeans_from_centroids: fitting_sql.KMEANS_FROM_CENTROIDS,
    fitting.kmeans_cost_history: fitting_sql.KMEANS_COST_HISTORY,
    fitting.kmeans_many_clusters: fitting_sql.KMEANS_MANY_CLUSTERS,
    fitting.kmeans_weighted: fitting_sql.KMEANS_WEIGHTED,
    fitting.kmeans_per_lot: fitting_sql.KMEANS_PER_LOT,
    fitting.choose_k_sweep: fitting_sql.CHOOSE_K_SWEEP,
    fitting.best_of_restarts: fitting_sql.BEST_OF_RESTARTS,
    fitting.restart_stability: fitting_sql.RESTART_STABILITY,
    fitting.scaling_effect: fitting_sql.SCALING_EFFECT,
    fitting.kmeans_resume: fitting_sql.KMEANS_RESUME,
    describing.cluster_profiles: describing_sql.CLUSTER_PROFILES,
    describing.cluster_exemplars: describing_sql.CLUSTER_EXEMPLARS,
    describing.cluster_outliers: describing_sql.CLUSTER_OUTLIERS,
    describing.cluster_class_agreement: describing_sql.CLUSTER_CLASS_AGREEMENT,
    describing.saved_model_scoring: describing_sql.SAVED_MODEL_SCORING,
    describing.nearest_class_mean: describing_sql.NEAREST_CLASS_MEAN,
    scoring.update_centroids: scoring_sql.UPDATE_CENTROIDS,
    scoring.cluster_labels_rows: scoring_sql.CLUSTER_LABELS_ROWS,
    scoring.cluster_labels_counts: scoring_sql.CLUSTER_LABELS_COUNTS,
    scoring.sql_view: scoring_sql.MAIN_CLASS_PER_BIN,
    scoring.feature_variance_explained: scoring_sql.FEATURE_VARIANCE_EXPLAINED,
    scoring.cluster_scatter: scoring_sql.CLUSTER_SCATTER,
    scoring.cluster_similarity: scoring_sql.CLUSTER_SIMILARITY,
    scoring.davies_bouldin: scoring_sql.DAVIES_BOULDIN,
    scoring.silhouette_samples: scoring_sql.SILHOUETTE_SAMPLES,
    scoring.silhouette_samples_squared: scoring_sql.SILHOUETTE_SAMPLES_SQUARED,
    scoring.silhouette_cohesion: scoring_sql.SILHOUETTE_COHESION,
    scoring.silhouette_separation: scoring_sql.SILHOUETTE_SEPARATION,
    scoring.silhouette_coefficient: scoring_sql.SILHOUETTE_COEFFICIENT,
    scoring.silhouette_by_lot: scoring_sql.SILHOUETTE_BY_LOT,
    files.load_text_folder: files_sql.LOAD_TEXT_FOLDER,
    fitting.kmeans_from_lots: fitting_sql.KMEANS_FROM_LOTS,
    describing.cluster_labels_stored: describing_sql.CLUSTER_LABELS_BY_BIN,
    scoring.fine_cluster_similarity: scoring_sql.FINE_CLUSTER_SIMILARITY,
    scoring.silhouette_nearest_fine: scoring_sql.SILHOUETTE_NEAREST_FINE,
    searching.similar_beans_search: searching_sql.MOST_SIMILAR_BEANS,
    searching.assign_scans_to_lots: searching_sql.NEAREST_LOT,
    searching.reassign_after_move: searching_sql.LOTS_AFTER_MOVE,
    searching.lookup_point_ranged: features_sql.LOOKUP_POINT,
    customers.customer_activity: customers_sql.CUSTOMER_ACTIVITY,
    streams.stream_load_lines: streams_sql.LINE_TALLY,
    streams.stream_assign_scans: streams_sql.SCAN_ASSIGNMENTS,
    streams.stream_feature_bounds: streams_sql.STATION_BOUNDS,
    streams.stream_daily_cost: streams_sql.DAILY_COST,
    streams.stream_centroid_means: streams_sql.CENTROID_MEANS,
    streams.stream_latest_cluster: streams_sql.LATEST_CLUSTER,
    streams.stream_cluster_label_counts: streams_sql.SCAN_LABEL_COUNTS,
}

JOBS = list(SQL_BY_JOB)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql(outcome, duck, job):
    rows, _ = outcome(job)
    assert_same_rows(rows, duck.sql(SQL_BY_JOB[job]).to_arrow_table())
