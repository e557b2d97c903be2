"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.operators.skew import salted_join
from clustermill.session import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has the same two columns and is undirected; duplicates and self-loops are allowed.
    Each iteration contracts the edges of every partition to stars, then applies pointer jumping to
    redirect each edge to its root's root. This converges in a logarithmic number of iterations, or
    finishes as soon as the edges fit in one task. Edges are partitioned by their larger endpoint,
    so a large component does not cause skew at its root.
    """
    edges = checkpoint(edges.select("node", "root"))
    while edges.count() > edges_per_task:
        forest = _contract_partitions(edges, 2 * edges_per_task)
        parents = checkpoint(forest.groupBy("node").agg(F.expr("min(root) AS up")))
        root_parents = parents.selectExpr("node AS root", "up")
        joined = checkpoint(salted_join(forest, root_parents, ["root"], "node", "left"))
        n_edges, n_jumps = joined.selectExpr("count(*)", "count(up)").first()
        if not n_jumps and n_edges == parents.count():
            return forest
        redirected = joined.selectExpr("node", "coalesce(up, root) AS root")
        edges = checkpoint(
            redirected.repartition(math.ceil(n_edges / edges_per_task), "node")
        )
    return _contract_partitions(edges.coalesce(1), 2 * edges_per_task)


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Compute connected components in memory, in the output format of ``connected_components``."""
    nodes, endpoints = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    endpoints = endpoints.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def contract_edges(edges: pa.Table) -> pa.Table:
    """Apply ``compute_star_edges`` to an Arrow table of edges."""
    return compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _contract_partitions(edges: DataFrame, flush_threshold: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= flush_threshold:
                yield from contract_edges(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_buffered = [], 0
        if buffer:
            yield from contract_edges(pa.Table.from_batches(buffer)).to_batches()

    return checkpoint(edges.mapInArrow(contract, EDGE_SCHEMA))
