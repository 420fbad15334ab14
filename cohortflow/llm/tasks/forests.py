"""Partition-local edge contraction for connected components."""

from itertools import islice

import numpy as np
import pyarrow as pa

from cohortflow.llm.tasks.batches import Batches

_BATCHES_PER_CHUNK = 100


def contract(batches: Batches) -> Batches:
    """Link each ``node`` to the smallest node (``other``) in its connected component.

    Components are computed per chunk of batches. The output never has more edges than the input.
    """
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        is_non_root = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
        )
