"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from reelrank.llm.scratch import TableStore

EDGES_PER_STEP = 500_000


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Label each node with the smallest node id reachable through the edges in `batches`."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "label": nodes[roots]})


def connected_components(
    edges: DataFrame, table_store: TableStore, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Map each `node` in `edges` (a, b: bigint) to `component`, the smallest reachable node id.

    Each iteration partitions the edges by a pseudorandomly chosen endpoint and contracts them
    locally, about `edges_per_step` at a time. When a node receives multiple labels, those labels
    are linked in the next, smaller graph. The edges of a high-degree node can be split across any
    number of tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_step):
                buffer.append(batch.slice(start, edges_per_step))
                if sum(map(len, buffer)) >= edges_per_step:
                    yield _contract_edges(buffer)
                    buffer = []
        if buffer:
            yield _contract_edges(buffer)

    label_mappings = []
    for seed in count():
        anchor_expr = f"least(xxhash64(a, {seed}), xxhash64(b, {seed})) AS anchor"
        partitioned_edges = edges.selectExpr("a", "b", anchor_expr).hint(
            "rebalance", "anchor"
        )
        local_labels = partitioned_edges.sortWithinPartitions("anchor").mapInArrow(
            contract_partition, "node bigint, label bigint"
        )
        node_labels, num_conflicts = table_store.store_counted(
            local_labels.groupBy("node").agg(
                expr("sort_array(collect_set(label)) AS labels")
            ),
            where=size("labels") > 1,
        )
        label_mappings.append(node_labels.selectExpr("node", "labels[0] AS component"))
        if not num_conflicts:
            break
        label_edges = node_labels.selectExpr("labels[0] AS a", "explode(labels) AS b")
        edges = label_edges.where("a != b").distinct()

    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components
