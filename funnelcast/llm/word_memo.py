"""Per-worker cache of token ids by word, backed by fixed-size buffers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelcast.llm.batches import flatten_to_bytes

# Average space budget per word: text bytes, token ids and hash table slots.
WORD_BYTES, WORD_IDS, WORD_SLOTS = 12, 5, 3

# Tabulation hashing: a word's hash is the sum of one random value per (position, byte) pair.
HASH_POSITIONS = 32
HASH_TERMS = np.random.default_rng(0).integers(
    2**32, size=HASH_POSITIONS * 256, dtype=np.uint32
)


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge the values for rows where ``mask`` is true and where it is false, restoring the original row order."""
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class WordCache:
    """A token id cache that uses about 52 bytes per word of ``capacity`` and is cleared when full.

    Each slot points to the last word that hashed to it. Lookups compare the full word, so a hash collision
    only causes a word to be re-encoded.
    """

    def __init__(self, capacity: int):
        self._slots = np.zeros(capacity * WORD_SLOTS, np.int32)
        self._text = np.empty(capacity * WORD_BYTES, np.uint8)
        self._ids = np.empty(capacity * WORD_IDS, np.uint32)
        self._text_bounds, self._id_bounds = np.zeros((2, capacity + 1), np.int32)
        # Unused slots point to row 0, a sentinel that holds the empty string.
        self._rows = 1

    def recall(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token id lists of distinct, non-empty ``words``, calling ``encode_fn`` for cache misses."""
        data, offsets = flatten_to_bytes(words)
        positions = (
            np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        ) & (HASH_POSITIONS - 1)
        slots = np.add.reduceat(
            HASH_TERMS.take(256 * positions + data), offsets[:-1]
        ) % len(self._slots)
        rows = self._slots[slots]
        cached_words = pa.StringArray.from_buffers(
            self._rows, pa.py_buffer(self._text_bounds), pa.py_buffer(self._text)
        )
        is_hit = pc.equal(cached_words.take(rows), words).to_numpy(zero_copy_only=False)
        cached_ids = pa.ListArray.from_arrays(
            self._id_bounds[: self._rows + 1], self._ids
        ).take(rows[is_hit])
        new_words = words.filter(~is_hit)
        new_ids = encode_fn(new_words)
        self._remember(slots[~is_hit], new_words, new_ids)
        return merge_by_mask(is_hit, cached_ids, new_ids)

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        start, end = self._rows, self._rows + len(words)
        updates = (
            (self._text, self._text_bounds, *flatten_to_bytes(words)),
            (
                self._ids,
                self._id_bounds,
                ids.flatten().to_numpy(),
                ids.offsets.to_numpy(),
            ),
        )
        if any(
            end >= len(offsets) or offsets[start] + len(new_values) > len(values)
            for values, offsets, new_values, _ in updates
        ):
            self._slots[:], self._rows = 0, 1
            return
        for values, offsets, new_values, new_offsets in updates:
            offsets[start : end + 1] = offsets[start] + new_offsets
            values[offsets[start] : offsets[end]] = new_values
        self._slots[slots], self._rows = np.arange(start, end), end
