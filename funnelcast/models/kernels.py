"""NumPy kernels that run inside Spark tasks, on one Arrow batch or block at a time."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel

# Number of partial sums merged at a time in a tree reduction.
MERGE_FAN_IN = 16

# Per-key partial sums are smaller, so each task can merge more of them.
KEYED_MERGE_FAN_IN = 256


class SparseRows(NamedTuple):
    """``count`` sparse vectors in coordinate (COO) format: the row, feature and value of each nonzero entry."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build from a column produced by ``assemble_sparse_features``."""
        indices, values = vectors.flatten()
        rows = np.repeat(np.arange(len(vectors)), indices.value_lengths())
        return cls(
            len(vectors),
            rows,
            indices.flatten().to_numpy().astype(np.int64),
            values.flatten().to_numpy(),
        )

    def columns(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return a dense, column-major matrix of the given features, which must be distinct."""
        column_index = np.full(
            1 + max(self.features.max(initial=0), feature_ids.max(initial=0)),
            len(feature_ids),
        )
        column_index[feature_ids] = np.arange(len(feature_ids))
        matrix = np.zeros((len(feature_ids) + 1, self.count))
        matrix[column_index[self.features], self.rows] = self.values
        return matrix[:-1].T


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a 2-D array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Copy the rows of a 2-D array into an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.flatten())


def tree_sum(partials: RDD) -> list[np.ndarray]:
    """Sum a non-empty RDD of array lists element-wise using a tree reduction."""
    depth = max(1, math.ceil(math.log(partials.getNumPartitions(), MERGE_FAN_IN)))
    return partials.treeReduce(_add_arrays, depth)


def tree_sum_by_key(partials: RDD, num_keys: int, num_sources: int) -> RDD:
    """Like ``tree_sum``, but per key, for ``((key, source_index), arrays)`` pairs. The sums stay on the executors."""
    fan_in = KEYED_MERGE_FAN_IN
    while num_sources > 1:
        num_sources = math.ceil(num_sources / fan_in)
        rekeyed = partials.map(lambda kv: ((kv[0][0], kv[0][1] // fan_in), kv[1]))
        partials = rekeyed.reduceByKey(
            _add_arrays, min(num_keys * num_sources, partials.getNumPartitions())
        )
    return partials


def _add_arrays(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.add, left, right))


def checkpoint_unbatched(blocks: RDD) -> RDD:
    """Cache and checkpoint large items without batching, since zipping batched RDDs would re-pickle every item."""
    blocks = blocks._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks.checkpoint()
    return blocks


def quantize_for_exact_sum(values: np.ndarray, bits: int = 24) -> np.ndarray:
    """Round values to ``bits`` fractional bits, so that sums below 2 ** (53 - bits) are order-independent."""
    return np.round(values * 2.0**bits) / 2.0**bits


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds margins to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def field_pair_indices(feature_ids: np.ndarray) -> np.ndarray:
    """Return, per example, both row indices of each field pair in a factor matrix with one row per (feature, field)."""
    num_fields = feature_ids.shape[1]
    a, b = np.triu_indices(num_fields, 1)
    return np.stack(
        [feature_ids[:, a] * num_fields + b, feature_ids[:, b] * num_fields + a], axis=1
    )


def field_aware_margins(pairs: np.ndarray, num_fields: int) -> np.ndarray:
    """Sum the dot products of the factor pairs at ``field_pair_indices`` and divide by the number of fields."""
    return np.einsum("npk,npk->n", pairs[:, 0], pairs[:, 1]) / num_fields


def log_loss(
    margins: np.ndarray, users: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Return each example's log loss, summed over ``users`` users of whom ``positives`` have label 1."""
    return users * np.logaddexp(0, margins) - positives * margins


def field_aware_gradients(
    pairs: np.ndarray,
    num_fields: int,
    users: np.ndarray,
    positives: np.ndarray,
    l2: float,
):
    """Return the gradient of each example's L2-regularised log loss with respect to its factors."""
    loss_grad = (
        users * logistic(field_aware_margins(pairs, num_fields)) - positives
    ) / num_fields
    return (
        loss_grad[:, None, None, None] * pairs[:, ::-1]
        + (l2 * users)[:, None, None, None] * pairs
    )


def field_aware_gradient_and_loss(
    feature_ids: np.ndarray, counts: np.ndarray, factors: np.ndarray, l2: float
) -> list[np.ndarray]:
    """Return a batch's summed gradient, shaped like ``factors``, and its training and validation losses.

    ``feature_ids`` holds each example's row indices into ``factors``. ``counts`` holds its user and positive
    counts, first for the training split and then for the validation split.
    """
    indices = field_pair_indices(feature_ids)
    num_fields = feature_ids.shape[1]
    pairs = factors.reshape(len(factors) * num_fields, -1).take(indices, axis=0)
    losses = log_loss(
        field_aware_margins(pairs, num_fields)[:, None], counts[:, ::2], counts[:, 1::2]
    ).sum(axis=0)
    grads_by_dim = (
        field_aware_gradients(pairs, num_fields, counts[:, 0], counts[:, 1], l2)
        .reshape(indices.size, -1)
        .T
    )
    gradient = np.column_stack(
        [
            np.bincount(indices.ravel(), grad, len(factors) * num_fields)
            for grad in grads_by_dim
        ]
    )
    return [gradient.reshape(factors.shape), losses]


def adagrad_step(
    factors: np.ndarray,
    squared_grad_sum: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
):
    """Apply one AdaGrad step and return the updated factors and accumulated squared gradients."""
    squared_grad_sum = squared_grad_sum + gradient**2
    return (
        factors - learning_rate * gradient / np.sqrt(squared_grad_sum),
        squared_grad_sum,
    )
