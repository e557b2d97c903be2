"""Jobs that use a fitted model for cluster profiling, scoring and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.agreement import agreement, cross_tabulate, label_rows
from clustermill.operators.assignment import Model, assign
from clustermill.operators.batches import CachedPoints
from clustermill.operators.classify import (
    fit_nearest_centroid,
    classify,
    normalize_labels,
    fit_majority_vote,
)
from clustermill.operators.insight import find_exemplars, find_outliers
from clustermill.operators.kmeans import kmeans
from clustermill.operators.lloyd import Fit, converge
from clustermill.operators.points import valid_points
from clustermill.operators.profiling import feature_stats
from clustermill.operators.rules import fit_decision_tree, tree_to_dataframe
from clustermill.operators.scaling import fit_bounds
from clustermill.plans.inputs import N_BEAN_VARIETIES, InputTables
from clustermill.session import checkpoint, configured, materialize, make_temp_path
from clustermill.sources.buckets import BucketedTables
from clustermill.sources.models import get_fit_parameters, save_model
from clustermill.sources.tables import BEAN_DIM
from clustermill.workflows import score_scans

# The JDK lowercases by the same Unicode rules as ICU, whose tables take seconds to build per JVM.
JDK_CASE_MAPPING = {"spark.sql.icu.caseMappings.enabled": "false"}


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on scaled features and compute per-cluster statistics in the original units."""
    inputs = InputTables(spark, data_dir)
    stats = feature_stats(
        assign(inputs.beans(), inputs.scaled_fit().model), ["cluster_no"]
    )
    return stats.selectExpr("* EXCEPT (variance)", "sqrt(variance) AS std_value")


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters and return the ten beans nearest each centroid, with their variety if known."""
    inputs = InputTables(spark, data_dir)
    exemplars = materialize(
        find_exemplars(inputs.beans(), inputs.scaled_fit().model), 4
    )
    # Broadcast the exemplars (ten rows per cluster) to filter the labels without shuffling them.
    lookup = F.broadcast(exemplars) if exemplars.isLocal() else exemplars
    varieties = inputs.table("bean_labels").join(lookup, "point_id", "left_semi")
    return exemplars.join(varieties, "point_id", "left").select(
        "cluster_no", "place", "point_id", "distance", "variety"
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters and return the beans over three times the mean distance from their centroid."""
    inputs = InputTables(spark, data_dir)
    return find_outliers(inputs.beans(), inputs.scaled_fit())


def cluster_class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters and measure their agreement with the raw, unnormalized variety labels."""
    inputs = InputTables(spark, data_dir)
    labelled = label_rows(
        assign(inputs.beans(), inputs.scaled_fit().model), inputs.bean_labels()
    )
    return agreement(cross_tabulate(labelled)).withColumnRenamed(
        "n_points", "n_labelled"
    )


def cluster_sorting_rules(
    spark: SparkSession, data_dir: str, max_depth: int = 5
) -> DataFrame:
    """Fit clusters and explain them with a shallow decision tree that a sorting machine can apply."""
    inputs = InputTables(spark, data_dir)
    with CachedPoints(inputs.table("bean_points"), BEAN_DIM) as beans:
        (fit,) = converge(beans, [Fit(Model.of(inputs.centroids(), beans.bounds))])
        return tree_to_dataframe(spark, fit_decision_tree(beans, fit.model, max_depth))


def cluster_labels_stored(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write beans, varieties and bins as co-bucketed tables, and count them by fitted cluster.

    The three tables are joined without a shuffle, here and by any downstream job that reads them.
    """
    inputs = InputTables(spark, data_dir)
    beans = inputs.beans().select("point_id", "features")
    tables = BucketedTables.create(
        beans, output or make_temp_path(spark, "beans"), BEAN_DIM
    )
    assigned = assign(tables.write("points", beans), inputs.scaled_fit().model)
    labelled = label_rows(assigned, tables.write("labels", inputs.bean_labels()))
    bins = tables.write("bins", inputs.table("sorter_bins").toDF("point_id", "bin_no"))
    return cross_tabulate(labelled.join(bins, "point_id", "left"), ["bin_no"])


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model, then load it and write the assignments of the new scans."""
    inputs = InputTables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "scoring")
    fit = inputs.scaled_fit()
    save_model(spark, f"{output_dir}/model", fit.model, get_fit_parameters(fit))
    return score_scans(
        inputs.table("bean_scans"), f"{output_dir}/model", f"{output_dir}/assignments"
    )


def cluster_vote_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 4 * N_BEAN_VARIETIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit clusters, label each by majority vote of its labelled beans, and classify every bean.

    The clustering is unsupervised. The bounds, centroids and class labels are saved as a model.
    """
    inputs = InputTables(spark, data_dir)
    beans = inputs.beans().select("point_id", "features")
    fit = kmeans(beans, k, dim=BEAN_DIM, scale=True, seed=seed, allow_fewer=True)
    assigned = assign(beans, fit.model).select("point_id", "cluster_no")
    with configured(spark, JDK_CASE_MAPPING):
        members = checkpoint(
            assigned.join(normalize_labels(inputs.bean_labels()), "point_id", "left")
        )
    classifier = fit_majority_vote(members, fit.model)
    output_dir = output or make_temp_path(spark, "classifier")
    save_model(spark, output_dir, classifier, get_fit_parameters(fit))
    return classify(members, classifier).select(
        "point_id", "known_class", "cluster_no", "predicted_class", "confidence"
    )


def nearest_class_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one centroid per variety on the labelled beans, and classify the new scans."""
    inputs = InputTables(spark, data_dir)
    beans = inputs.beans()
    with configured(spark, JDK_CASE_MAPPING):
        labelled = beans.join(normalize_labels(inputs.bean_labels()), "point_id")
        classifier = fit_nearest_centroid(
            labelled, BEAN_DIM, fit_bounds(beans, BEAN_DIM)
        )
    scans = assign(valid_points(inputs.table("bean_scans"), BEAN_DIM), classifier.model)
    deduplicated = scans.select("scan_id", "cluster_no", "distance").dropDuplicates(
        ["scan_id"]
    )
    return classify(deduplicated, classifier).select(
        "scan_id", "predicted_class", "distance"
    )
