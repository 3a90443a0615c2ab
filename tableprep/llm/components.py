"""Connected components of an arbitrary graph, with a bounded number of edges in memory per task.

Each task first contracts its edges locally. Components that span tasks are merged by alternating
large-star and small-star steps (Kiveris et al., 2014), which converge in a logarithmic number of
iterations even on chains. Every step is checkpointed to the shared folder, so losing an executor
only requires recomputing the current step.
"""

import math
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tableprep.llm.batches import broadcast_to_workers
from tableprep.llm.salting import salted_join
from tableprep.sources.locations import (
    ManagedFolder,
    materialize,
    scratch_folder,
    shared_folder,
)

EDGES_PER_TASK = 1_000_000


def connected_components(
    df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``df`` is an edge list with two long columns. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. Root nodes get no row of their own.
    """
    src, dst = (df[name] for name in df.columns)
    edges = df.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    steps = cycle((_large_star, _small_star))
    previous_folder = None
    with scratch_folder(shared_folder(df.sparkSession)) as scratch:
        while True:
            folder = ManagedFolder(scratch, "step")
            edges = materialize(edges, folder / "edges")
            if previous_folder is not None:
                previous_folder.remove()
            n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
            contracted = _contract_edges(edges.coalesce(n_tasks), edges_per_task)
            if n_tasks == 1:
                return materialize(contracted.toDF("node", "root"))
            edges = materialize(contracted.distinct(), folder / "contracted")
            parents = materialize(_find_parents(edges), folder / "parents")
            if parents.filter("unsettled").isEmpty():
                return materialize(
                    parents.select("node", F.col("parent").alias("root"))
                )
            edges, previous_folder = next(steps)(edges, parents), folder


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's parent: the smallest of its neighbours with a lower ID.

    A node is ``unsettled`` (not yet converged) if it has any other neighbour.
    """
    parent_candidates = edges.select(F.col("high").alias("node"), "low")
    ends = parent_candidates.union(edges.select("low", F.lit(None)))
    nodes = ends.groupBy("node").agg(
        F.min("low").alias("parent"), (F.count("*") > 1).alias("unsettled")
    )
    return nodes.filter(F.col("parent").isNotNull())


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's parent, if it has one."""
    joined = salted_join(edges, parents.withColumnRenamed("node", "low"), "low", "left")
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the smallest of those neighbours."""
    joined = salted_join(edges, parents.withColumnRenamed("node", "high"), "high")
    new_high = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("parent").alias("low"))


def _contract_edges(edges: DataFrame, flush_threshold: int) -> DataFrame:
    to_star_edges_bc = broadcast_to_workers(edges.sparkSession, _to_star_edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
            if sum(chunk.shape[1] for chunk in buffer) > flush_threshold:
                yield to_star_edges_bc.value(np.hstack(buffer))
                buffer.clear()
        if buffer:
            yield to_star_edges_bc.value(np.hstack(buffer))

    return edges.mapInArrow(contract_partition, "high long, low long")


def _to_star_edges(ends: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so that each component is a star centred on its smallest node."""
    nodes, inverse = np.unique(ends, return_inverse=True)
    high, low = inverse.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(high):
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        a, b = roots[high], roots[low]
        high = np.maximum(a, b)[a != b]
        low = np.minimum(a, b)[a != b]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots][is_leaf]})
