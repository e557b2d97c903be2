"""Verify candidate near duplicates by comparing their full shingle sets.

Candidates are grouped into *neighbourhoods* of unbounded size. Each is split into blocks, and a
task processes one or two blocks. A single-block neighbourhood has no edges to other neighbourhoods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.llm.components import EDGE_SCHEMA, connected_components
from clustermill.llm.documents import materialize_to_parquet
from clustermill.llm.sketches import Sketcher
from clustermill.operators.skew import salted_join, with_group_totals
from clustermill.session import checkpoint


def compute_exact_components(shingle_sets: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the exact components of the shingle sets, in the ``connected_components`` format.

    ``shingle_sets`` has one row per ``node``, with its ``neighbourhood``, its ``shingles`` and its
    ``load`` as a fraction of a block's capacity.

    Each block is verified first. This repeats with one representative per remaining component, as
    long as each pass halves their number, so a large group of duplicates collapses to one component
    in linear work. A final pass compares components that share enough shingles, across all
    multi-block neighbourhoods.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.groupBy("tile")
        return checkpoint(
            grouped.applyInArrow(
                lambda tile: sketcher.verified_edges(tile), EDGE_SCHEMA
            )
        )

    def verify_within_blocks(members: DataFrame) -> DataFrame:
        blocked_sets = shingle_sets.join(members.select("node", "block"), "node")
        tile_expr = "array(neighbourhood, block) AS tile"
        return verify_tiles(
            blocked_sets.selectExpr("*", tile_expr, "node AS component")
        )

    members = _assign_blocks(shingle_sets.drop("shingles"))
    edges = verify_within_blocks(members)
    multi_block_members = remaining = members.filter("n_blocks > 1")
    n_previous, n_remaining = None, remaining.count()
    if not n_remaining:
        return edges
    while n_remaining and (n_previous is None or 2 * n_remaining <= n_previous):
        members = _assign_blocks(remaining.join(edges, "node", "left_anti"))
        edges = edges.unionByName(verify_within_blocks(members))
        remaining = members.filter("n_blocks > 1")
        n_previous = n_remaining
        n_remaining = remaining.count()
    components = connected_components(edges)
    members = _with_component_sizes(
        shingle_sets.join(multi_block_members, "node", "left_semi").join(
            components, "node", "left"
        )
    )
    shared_shingles = _count_shared_shingles(
        shingle_sets.select("node", "shingles").join(members, "node")
    )
    cutoffs = checkpoint(_compute_frequency_cutoffs(shared_shingles, sketcher))
    if cutoffs.isEmpty():
        return components
    probes = salted_join(shared_shingles, cutoffs, ["component"], "shingle").filter(
        "n_holders <= cutoff"
    )
    probes = materialize_to_parquet(probes, "rare-shingles")
    comparisons = _group_small_components(probes).unionByName(
        _pair_with_large_components(probes, shared_shingles, sketcher)
    )
    tiles = _open_tiles(members, checkpoint(comparisons))
    new_edges = verify_tiles(
        shingle_sets.join(tiles, "node")
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    return connected_components(components.unionByName(new_edges))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into ``n_blocks`` blocks, each with a load of about one."""
    members = members.select("neighbourhood", "node", "load")
    with_block_counts = with_group_totals(
        members, ["neighbourhood"], "node", "ceil(sum(load)) AS n_blocks"
    )
    return checkpoint(
        with_block_counts.selectExpr("*", "pmod(xxhash64(node), n_blocks) AS block")
    )


def _with_component_sizes(shingle_sets: DataFrame) -> DataFrame:
    """Return each node with its ``component`` and that component's size statistics.

    ``least_size`` is the size of its smallest set, and ``is_large`` means it exceeds one block.
    """
    columns = "neighbourhood", "node", "load", "coalesce(root, node) AS component"
    members = checkpoint(
        shingle_sets.selectExpr(*columns, "bigint(size(shingles)) AS size")
    )
    agg_exprs = "sum(load) > 1 AS is_large", "min(size) AS least_size"
    return checkpoint(with_group_totals(members, ["component"], "node", *agg_exprs))


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each component's distinct shingles that also occur in another component.

    ``n_holders`` is the number of components that contain the shingle.
    """
    shingles = shingle_sets.selectExpr(
        "component", "least_size", "is_large", "explode(shingles) AS shingle"
    )
    shingles = materialize_to_parquet(shingles.distinct(), "component-shingles")
    shingle_counts = with_group_totals(
        shingles, ["shingle"], "component", "count(*) AS n_holders"
    )
    return materialize_to_parquet(
        shingle_counts.filter("n_holders > 1"), "shared-shingles"
    )


def _compute_frequency_cutoffs(
    shared_shingles: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return a prefix-filter ``cutoff`` for each component that shares enough shingles to match.

    Pages that only have a template in common do not qualify. The ``n_skipped`` shingles that occur
    in more than ``cutoff`` components cannot reach the threshold on their own, so the rarest shingle
    shared by two matching sets is among the remaining shingles, or *probes*, of both.
    """
    histogram = shared_shingles.groupBy("component", "least_size", "n_holders").count()
    running_total_expr = (
        "sum(count) OVER (PARTITION BY component ORDER BY n_holders DESC) AS through"
    )
    meets_threshold = sketcher.reaches(F.col("through"), F.col("least_size"))
    return (
        histogram.selectExpr("*", running_total_expr)
        .filter(meets_threshold)
        .groupBy("component")
        .agg(
            F.expr("max(n_holders) AS cutoff"),
            F.expr("min(through - count) AS n_skipped"),
        )
    )


def _group_small_components(probes: DataFrame) -> DataFrame:
    """Group small components that are connected by common probes.

    Each group (``share``) is compared with itself, so it is its own ``partner``.
    """
    small_probes = probes.filter("NOT is_large").selectExpr(
        "component AS node", "shingle"
    )
    root_edges = connected_components(
        with_group_totals(small_probes, ["shingle"], "node", "min(node) AS root")
    )
    groups = root_edges.union(root_edges.select("root", "root").distinct())
    return groups.selectExpr(
        "node AS component", "xxhash64(root) share", "xxhash64(root) partner"
    )


def _pair_with_large_components(
    probes: DataFrame, shared_shingles: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Plan the comparisons that involve a large component.

    Returns each ``component`` with its group (``share``) and the group to compare it with
    (``partner``). A large component is its own group, whose blocks need no comparison with each
    other. All small components that share enough shingles with it form another group.
    """
    large_shingles = shared_shingles.filter("is_large").selectExpr(
        "shingle", "component AS host"
    )
    candidate_pairs = checkpoint(
        salted_join(probes, large_shingles, ["shingle"], "component")
        .filter("host != component")
        .groupBy("component", "host", "is_large", "n_skipped", "least_size")
        .count()
        .filter(sketcher.reaches(F.expr("count + n_skipped"), F.col("least_size")))
        .withColumn(
            "share",
            F.expr("IF(is_large, xxhash64(component), xxhash64(host, 'guests'))"),
        )
    )
    probe_side = candidate_pairs.selectExpr(
        "component", "share", "xxhash64(host) AS partner"
    )
    return probe_side.union(
        candidate_pairs.selectExpr("host", "xxhash64(host)", "share")
    ).distinct()


def _open_tiles(members: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each node's ``component``, ``block`` and ``tiles`` per comparison in ``meetings``."""
    paired = checkpoint(salted_join(members, meetings, ["component"], "node"))
    loads = paired.select("node", "share", "load").distinct()
    block_counts = checkpoint(
        loads.groupBy("share").agg(F.expr("ceil(sum(load)) AS n_own"))
    )
    paired = salted_join(paired, block_counts, ["share"], "node")
    partner_blocks_expr = (
        "transform(sequence(0, n_other - 1), number -> xxhash64(partner, number))"
    )
    tiles_expr = (
        f"transform({partner_blocks_expr}, other -> sort_array(array(block, other)))"
    )
    return (
        salted_join(
            paired, block_counts.toDF("partner", "n_other"), ["partner"], "node"
        )
        .selectExpr("*", "xxhash64(share, pmod(xxhash64(node), n_own)) AS block")
        .selectExpr("node", "component", "block", f"{tiles_expr} AS tiles")
    )
