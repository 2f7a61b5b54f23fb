"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

In each iteration, every node gets a pseudorandom hash and merges into the lowest-hash node it can reach within a single
batch of edges; the candidates include all its neighbours. This removes a constant fraction of the nodes regardless of
graph shape, so even a long chain takes a logarithmic number of iterations. Iteration stops when no edges remain.

High-degree nodes do not cause skew: representatives are chosen by an aggregation with a map-side combine, and the joins
that relabel edge endpoints salt such nodes across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.disjoint_sets import DisjointSets
from millrace.operators.joins import join_lookup, join_materialized_lookup
from millrace.session import register_module_by_value
from millrace.storage.scratch import materialize

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component` (the smallest member) and component `size`."""
    representatives = component_representatives(edges)
    components = representatives.groupBy("host").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(representatives, components, ["host"], frequency="size").drop(
        "host"
    )


def component_representatives(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each `node` of a two-column edge list to its component representative, `host`."""
    edges = materialize(edges.toDF("a", "b").dropna(), "edges")
    mappings = []
    while not (mappings and edges.isEmpty()):
        mappings.append(
            materialize(_choose_representatives(edges, salt=len(mappings)), "merges")
        )
        edges = materialize(contract_edges(edges, mappings[-1]).distinct(), "edges")

    representatives = mappings.pop().drop("degree")
    for mapping in reversed(mappings):
        joined = join_materialized_lookup(
            mapping, representatives.toDF("host", "final"), ["host"]
        )
        representatives = materialize(
            joined.selectExpr("node", "coalesce(final, host) AS host"), "hosts"
        )
    return representatives


def contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Relabel edge endpoints using a materialized table of `node`, `host` and `degree`, and drop self-loops."""
    for endpoint in ("a", "b"):
        edges = join_materialized_lookup(
            edges,
            representatives.toDF(endpoint, f"host_{endpoint}", "degree"),
            [endpoint],
            "degree",
        ).drop("degree")
    return edges.filter("host_a != host_b").selectExpr(
        "least(host_a, host_b) AS a", "greatest(host_a, host_b) AS b"
    )


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    node_type = edges.dtypes[0][1]
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64(a, {salt}) AS lot_a", f"xxhash64(b, {salt}) AS lot_b"
    )
    candidates = hashed.mapInArrow(
        _propose_representatives,
        f"node {node_type}, host {node_type}, lot bigint, degree bigint",
    )
    return candidates.groupBy("node").agg(
        F.min_by("host", "lot").alias("host"), F.sum("degree").alias("degree")
    )


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's lowest-hash reachable node and its degree, both computed within a single batch."""
    for edges in batches:
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [edges["lot_a"], edges["lot_b"]]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        endpoint_ranks = np.argsort(hash_order)[endpoints.indices.to_numpy()]
        sets = DisjointSets(len(nodes))
        sets.join(*endpoint_ranks.reshape(2, -1))
        columns = [
            nodes,
            nodes.take(sets.roots),
            hashes[hash_order][sets.roots],
            np.bincount(endpoint_ranks),
        ]
        yield pa.record_batch(columns, names=["node", "host", "lot", "degree"])
