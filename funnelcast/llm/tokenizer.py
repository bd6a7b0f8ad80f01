"""Tokenize Arrow batches inside Spark tasks using a tokenizer file.

Token ids exactly match the underlying library's output for the full text, without added special
tokens, truncation or padding. Two optimizations depend on how the tokenizer handles whitespace, which
is detected by encoding a probe text both whole and split:

- Long texts are split at boundaries that no token crosses, so the library never processes a huge string.
- If words are encoded independently of their context, or depend only on the leading space, each distinct
  word is encoded once and cached.
"""

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from funnelcast.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    flatten_to_bytes,
    release_arrow_memory,
    segment_sums,
)
from funnelcast.llm.word_memo import WordCache, merge_by_mask

FOLDER_VARIABLE = "TOKENIZER_DIR"

SEGMENT_CHARS = 32_768
BATCH_BYTES = 2**20
# Tokenizer libraries use on the order of 100 bytes per input byte in a call, and are fastest when that fits in cache.
CALL_BYTES = 16 * 2**10
WORDS_PER_LINE = 64
MEMO_WORDS = 1_000_000

ID_LISTS = pa.list_(pa.uint32())

# Candidate patterns for safe split boundaries. Matched characters are dropped when a text is split.
MARKS = "!#$%&*,.:;?"
AROUND_WORDS = re.compile(rf"[\x20\x09-\x0D]|(?<=[A-Za-z])(?=[{MARKS}])")
BEFORE_WORDS = re.compile(
    rf"(?=[\x20\x09-\x0D][^\W_])|(?<=[\x09-\x0D])(?=[^\W_])|(?<=[A-Za-z])(?=[{MARKS}])"
)
BEFORE_SPACE = re.compile(r"(?<=\w)(?= \w)")
AT_SPACE = re.compile(r"(?<=\w) (?=\w)")
PROBE = (
    " It's a  café, 42 km\tΟΔΟΣ (x_y)\n\nNew York 语言 模型\r\n7 8 \u0301e\x0bof\x0cthe U.S. end... "
    + " ".join(f"so{mark}on" for mark in MARKS)
)

# Byte class lookup table for finding the same boundaries as AROUND_WORDS.
SPACE, LETTER, MARK, OTHER = range(4)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[list(string.whitespace.encode())] = SPACE
BYTE_CLASSES[list(string.ascii_letters.encode())] = LETTER
BYTE_CLASSES[list(MARKS.encode())] = MARK

# Word-start bytes for BEFORE_WORDS: ASCII letters and digits, and UTF-8 lead bytes that never start whitespace.
OPENS_WORD = np.zeros(256, bool)
OPENS_WORD[
    [
        *(string.ascii_letters + string.digits).encode(),
        *range(0xC3, 0xE1),
        *range(0xE4, 0xF5),
    ]
] = True

# The character that represents a space in byte-level vocabularies.
SPACE_SYMBOL = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"set {FOLDER_VARIABLE} to the folder that holds {filename} on every machine"
        )
    return os.path.join(folder, filename)


class Encoder:
    """Tokenizes Arrow string arrays, treating nulls as empty strings.

    ``word_end_ids`` and ``word_start_ids`` are the ids of tokens that end and start a word, respectively.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], list[list[int]]],
        special_tokens: Iterable[str] = (),
        word_end_ids: Iterable[int] = (),
        word_start_ids: Iterable[int] = (),
    ):
        self._library = encode_fn
        self._word_ends = np.fromiter(word_end_ids, np.uint32)
        self._word_starts = np.fromiter(word_start_ids, np.uint32)
        probe = " ".join([PROBE, *special_tokens])
        (expected,) = encode_fn([probe])
        safe_patterns = [
            p
            for p in (AROUND_WORDS, BEFORE_SPACE, AT_SPACE)
            if sum(encode_fn(p.split(probe)), []) == expected
        ]
        self.boundary = safe_patterns[0] if safe_patterns else None
        self._by_spaced_words = (
            len(self._word_starts) > 0
            and sum(encode_fn(BEFORE_WORDS.split(probe)), []) == expected
        )
        self._memo = WordCache(MEMO_WORDS)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, text_offsets = self._segmented(texts)
        lengths = [
            _token_counts(*self._parts(batch))
            for batch in slice_by_bytes(segments, BATCH_BYTES)
        ]
        release_arrow_memory()
        return segment_sums(
            np.concatenate([np.empty(0, np.int64), *lengths]), text_offsets
        )

    def encode(
        self, texts: pa.Array, keep_buffers: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text.

        Set ``keep_buffers`` to skip releasing Arrow memory when more calls will follow.
        """
        segments, text_offsets = self._segmented(texts)
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for batch in slice_by_bytes(segments, BATCH_BYTES):
            encoded, indices, offsets = self._parts(batch)
            ids.append(encoded.take(indices).flatten().to_numpy())
            lengths.append(_token_counts(encoded, indices, offsets))
        if not keep_buffers:
            release_arrow_memory()
        return np.concatenate(ids), segment_sums(np.concatenate(lengths), text_offsets)

    def _segmented(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split long texts into segments. Return all segments and each text's offsets into them."""
        texts = texts.cast(pa.string()).fill_null("")
        long_rows = (
            np.flatnonzero(pc.binary_length(texts).to_numpy() > SEGMENT_CHARS)
            if self.boundary
            else ()
        )
        segment_counts = np.ones(len(texts), np.int64)
        chunks = []
        next_row = 0
        for row in long_rows:
            segments = pa.array(self._cut(texts[row].as_py()), pa.string())
            chunks += [texts[next_row:row], segments]
            segment_counts[row], next_row = len(segments), row + 1
        return (
            pa.concat_arrays([*chunks, texts[next_row:]]) if chunks else texts
        ), lengths_to_offsets(segment_counts)

    def _cut(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := self.boundary.search(text, start + SEGMENT_CHARS):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def _parts(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token id lists, the indices that put them in text order, and each segment's offsets into the indices."""
        if self.boundary is AROUND_WORDS:
            (words, offsets), encode_fn = _split_words(segments), self._encode_words
        elif self._by_spaced_words:
            (words, offsets), encode_fn = (
                _split_spaced_words(segments),
                self._encode_spaced_words,
            )
        else:
            return (
                self._call(segments),
                np.arange(len(segments)),
                np.arange(len(segments) + 1),
            )
        dict_array = words.dictionary_encode()
        return (
            self._memo.recall(dict_array.dictionary, encode_fn),
            dict_array.indices.to_numpy(),
            offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, joining the alphabetic ones into lines, which is twice as fast.

        Falls back to encoding each word separately unless there is exactly one end-of-word token per joined word.
        """
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        if len(self._word_ends) and (num_alpha := is_alpha.sum()):
            ids = self._as_running_text(words.filter(is_alpha), " ")
            ends = 1 + np.flatnonzero(np.isin(ids, self._word_ends))
            if len(ends) == num_alpha:
                alpha_ids = pa.ListArray.from_arrays(np.append(0, ends), ids)
                return merge_by_mask(
                    is_alpha, alpha_ids, self._call(words.filter(~is_alpha))
                )
        return self._call(words)

    def _encode_spaced_words(self, words: pa.Array) -> pa.Array:
        """Like ``_encode_words``, but joins space-prefixed alphabetic words and expects one word-start token each."""
        is_spaced_alpha = pc.and_(
            pc.starts_with(words, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, 1)),
        )
        is_spaced_alpha = is_spaced_alpha.to_numpy(zero_copy_only=False)
        ids = self._as_running_text(words.filter(is_spaced_alpha), "")
        starts = np.flatnonzero(np.isin(ids, self._word_starts))
        if len(starts) != is_spaced_alpha.sum():
            return self._call(words)
        alpha_ids = pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
        return merge_by_mask(
            is_spaced_alpha, alpha_ids, self._call(words.filter(~is_spaced_alpha))
        )

    def _as_running_text(self, words: pa.Array, separator: str) -> pa.Array:
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_LINE), len(words)], words
        )
        return self._call(pc.binary_join(lines, separator)).flatten()

    def _call(self, texts: pa.Array) -> pa.Array:
        results = (
            pa.array(self._library(batch.to_pylist()), ID_LISTS)
            for batch in slice_by_bytes(texts, CALL_BYTES)
        )
        return pa.concat_arrays([pa.array([], ID_LISTS), *results])


def _split_words(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split segments at ``AROUND_WORDS``. Return the words and each segment's offsets into them."""
    data, segment_offsets = flatten_to_bytes(segments)
    byte_class = BYTE_CLASSES.take(data)
    is_start = np.zeros(len(byte_class) + 1, bool)
    is_start[1:-1] = (byte_class[:-1] == SPACE) | (
        (byte_class[:-1] == LETTER) & (byte_class[1:] == MARK)
    )
    is_start[segment_offsets] = True
    non_space = byte_class != SPACE
    word_bytes = data[non_space]
    word_offsets = np.append(
        np.flatnonzero(is_start[:-1][non_space]), len(word_bytes)
    ).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words, np.searchsorted(
        np.flatnonzero(is_start[:-1] & non_space), segment_offsets
    )


def _split_spaced_words(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``_split_words``, but splits at ``BEFORE_WORDS``, which preserves every byte."""
    data, segment_offsets = flatten_to_bytes(segments)
    byte_class = BYTE_CLASSES.take(data)
    precedes_word = (byte_class[:-1] == SPACE) & OPENS_WORD.take(data[1:])
    # Trailing whitespace in a segment must not be treated as a prefix of the next segment's first word.
    precedes_word[
        segment_offsets[(segment_offsets > 0) & (segment_offsets < len(data))] - 1
    ] = False
    is_start = np.zeros(len(byte_class) + 1, bool)
    is_start[1:-1] = (precedes_word & (data[:-1] != ord(" "))) | (
        (byte_class[:-1] == LETTER) & (byte_class[1:] == MARK)
    )
    is_start[:-2] |= precedes_word
    is_start[segment_offsets] = True
    word_offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, segment_offsets)


def _token_counts(
    encoded: pa.Array, parts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return segment_sums(encoded.value_lengths().to_numpy()[parts], offsets)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` .json or ``sentencepiece`` .model file, cached per process."""
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return Encoder(lambda texts: processor.encode(texts, num_threads=1))
    if not path.endswith(".json"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    tokens = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    ]
    # Only the standard byte-level pre-tokenizer is known to end a token at every BEFORE_WORDS boundary.
    is_byte_level = (
        isinstance(tokenizer.pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    )
    return Encoder(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        (
            token_id
            for token_id, token in enumerate(tokens)
            if suffix and token.endswith(suffix)
        ),
        (
            token_id
            for token_id, token in enumerate(tokens)
            if is_byte_level and token.startswith(SPACE_SYMBOL)
        ),
    )
