"""Python kernels that run on executors, each processing a bounded chunk of data at a time."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compose_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute an exclusive segmented prefix scan over affine maps `x -> _keep * x + _add`.

    Appends `_kept` and `_added`, where `x -> _kept * x + _added` is the composition of the
    preceding rows' maps. The scan resets at every row where `_opens` is true.
    """
    carry_scale, carry_offset = 1.0, 0.0
    for batch in filter(len, batches):
        scale, offset, done = (
            np.array(batch[name]) for name in ("_keep", "_add", "_opens")
        )
        prefix_scale = np.where(done, 1.0, np.append(carry_scale, scale[:-1]))
        prefix_offset = np.where(done, 0.0, np.append(carry_offset, offset[:-1]))
        done[0], stride = True, 1
        while not done.all():
            pending_idx = np.flatnonzero(~done)
            prev_idx = pending_idx - stride
            prefix_offset[pending_idx] += (
                prefix_scale[pending_idx] * prefix_offset[prev_idx]
            )
            prefix_scale[pending_idx] *= prefix_scale[prev_idx]
            done[pending_idx] = done[prev_idx]
            stride *= 2
        carry_scale = scale[-1] * prefix_scale[-1]
        carry_offset = scale[-1] * prefix_offset[-1] + offset[-1]
        yield batch.append_column("_kept", pa.array(prefix_scale)).append_column(
            "_added", pa.array(prefix_offset)
        )


def _encode_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    sources, targets = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, sources, targets


def find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    parent = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent


def _compute_local_roots(edges: pa.Table) -> pa.RecordBatch:
    nodes, sources, targets = _encode_nodes(edges)
    priorities = np.empty(len(nodes), dtype=np.int64)
    priorities[sources], priorities[targets] = edges["src_draw"], edges["dst_draw"]
    priority_order = np.argsort(priorities)
    rank = np.argsort(priority_order)
    root_ranks = find_component_roots(len(nodes), rank[sources], rank[targets])
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(priority_order[root_ranks[rank]])}
    )


def local_roots(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map nodes to their component's minimum-priority node, per chunk of about `max_edges` edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= max_edges:
            yield _compute_local_roots(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _compute_local_roots(pa.Table.from_batches(buffer))
