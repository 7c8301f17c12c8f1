"""Connected components by randomised contraction.

Each iteration assigns every node a pseudorandom priority, merges it into the highest-priority node
it is known to be connected to, and rewrites the edges. A constant fraction of the nodes is removed
each time, so paths of any length take a logarithmic number of iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Each task finds components among its local
edges before the shuffle, so most graphs converge in two or three iterations.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from postlake.operators.combining import join_lookup
from postlake.sources.scratch import ScratchTables

# Arrow batches that a task processes at once: two million edges at Spark's default batch size.
MAX_BATCHES_PER_CHUNK = 200

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, scratch: ScratchTables | None = None
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edge list (``a``, ``b``).

    Node IDs are integers, and each component is identified by one of its nodes. The result depends
    on one table per iteration. These are tracked in ``scratch`` so the caller can release them.
    """
    scratch = scratch or ScratchTables()
    edge_scratch = ScratchTables()
    mappings = []
    edges = edge_scratch.store(
        edges.select(*(F.col(endpoint).cast("bigint") for endpoint in "ab"))
    )
    for seed in itertools.count():
        representatives, converged = _choose_representatives(edges, seed, scratch)
        mappings.append(representatives)
        if converged:
            break
        edges = edge_scratch.advance(_contract_edges(edges, representatives))
    edge_scratch.keep_only()

    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = join_lookup(
            representatives, labels.toDF("leader", "final"), "leader", how="left"
        ).select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _choose_representatives(
    edges: DataFrame, seed: int, scratch: ScratchTables
) -> tuple[DataFrame, bool]:
    """Return each node's representative (``leader``) and whether the algorithm has converged.

    It converges when no node has conflicting proposals, so no edge connects two representatives.
    """
    priorities = (
        xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}") for endpoint in "ab"
    )
    proposals = edges.select("a", "b", *priorities).mapInArrow(
        _propose_representatives, "node bigint, leader bigint, priority bigint"
    )
    representatives, metrics = scratch.store_measuring(
        proposals.groupBy("node").agg(
            min_by("leader", "priority").alias("leader"),
            (F.min("leader") != F.max("leader")).alias("disputed"),
        ),
        disputes=count_if("disputed"),
    )
    return representatives.drop("disputed"), not metrics["disputes"]


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_lookup(
            edges, representatives.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    endpoints = ("leader_a", "leader_b")
    contracted = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the highest-priority (lowest hash) node in its chunk-local component."""
    while chunk := list(itertools.islice(batches, MAX_BATCHES_PER_CHUNK)):
        a, b, priority_a, priority_b = (
            col.to_numpy() for col in pa.Table.from_batches(chunk)
        )
        # The hash is one-to-one on 64-bit integers, so a priority uniquely identifies its node.
        priorities, first_indices, endpoints = np.unique(
            np.concatenate([priority_a, priority_b]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = _find_component_roots(endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "priority": priorities[roots]}
        )


def _find_component_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    roots = np.arange(node_count)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
