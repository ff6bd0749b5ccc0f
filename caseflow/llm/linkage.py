"""Connected components of linked documents."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.workers import ship_package
from caseflow.operators.components import component_roots

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the distinct edges (``one``, ``other``) to its component's smallest node, the ``root``.

    Roots are omitted from the result. Each task first contracts its partition of the edges to star graphs,
    which leaves fewer edges and shorter paths for the distributed passes.
    """
    ship_package(edges.sparkSession)
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    partitioned = edges.select("one", "other").repartition(n_partitions)
    return component_roots(
        partitioned.mapInArrow(_contract_edges, "one long, other long"),
        [],
        "one",
        "other",
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, (src, dst) = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    yield pa.record_batch({"one": nodes[parent], "other": nodes})
