"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is encoded in
the longest context in which it was observed, plus an escape cost for every longer context (method C, with
exclusions). The model is static, so these costs are precomputed, and a text is assigned to the language that
encodes it in the fewest bits.

Texts are lowercased before encoding, and each run of non-letter ASCII characters is collapsed to one space.

Each tree is built in a single task and stored as one row of a table. Trees are broadcast in groups that fit
within ``spark.funnelcast.broadcastBytes``, one group per pass, so the number of languages is not limited.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    explode,
    greatest,
    octet_length,
    when,
)

from funnelcast.llm.batches import (
    slice_by_bytes,
    flatten_to_bytes,
    prepare_text_workers,
    release_arrow_memory,
)
from funnelcast.llm.documents import (
    to_valid_utf8,
    unused_column_name,
    hash_to_uniform,
    text_or_empty,
)
from funnelcast.operators.skew import get_broadcast_threshold, size_aware_join
from funnelcast.runtime import checkpoint, checkpoint_to_parquet

UNDETERMINED = "und"
SPACE = 32
BYTES_AT_ONCE = 2**20

# One in this many labelled texts is initially held out to estimate each language's bits per byte on unseen text.
HELD_OUT_EVERY = 8

# Extra bits allowed above a language's threshold, so that a short text is not rejected for one rare word.
GRACE_BITS = 48

_BYTES = np.arange(256, dtype=np.uint8)
SYMBOLS = np.where(
    (_BYTES >= 128) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))), _BYTES, SPACE
).astype(np.uint8)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``order`` is the maximum context length in bytes, at most 6.

    Each language is trained on a sample of whole texts totalling about ``sample_bytes`` bytes, or on all of its
    texts if they total less. This is the only limit on tree size; counts are never pruned.
    """

    order: int = 4
    sample_bytes: int = 4_000_000

    def __post_init__(self):
        if not 0 <= self.order <= 6:
            raise ValueError("the order must lie between 0 and 6")


DEFAULT_LANGUAGES = LanguageSettings()


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams (a byte and its context packed into an int64), with each text's offsets in the chunk.

    Each text is padded with leading spaces and a trailing space, so its n-grams do not depend on adjacent texts.
    """
    padded = pc.binary_join_element_wise(
        " " * (order + 1), pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    content, offsets = flatten_to_bytes(padded)
    symbols = SYMBOLS[content]
    is_padding = np.zeros(len(symbols), bool)
    is_padding[(offsets[:-1, None] + np.arange(order + 1)).ravel()] = True
    keep_mask = is_padding | (symbols != SPACE) | (np.roll(symbols, 1) != SPACE)
    symbols = symbols[keep_mask]
    is_padding = is_padding[keep_mask]
    starts = np.flatnonzero(is_padding)[:: order + 1]
    offsets = np.append(starts, len(symbols)) - (order + 1) * np.arange(len(offsets))
    num_yielded = 0
    for start in range(order, len(symbols), BYTES_AT_ONCE):
        stop = min(len(symbols), start + BYTES_AT_ONCE)
        ngrams = np.zeros((stop - start, 8), np.uint8)
        for lag in range(order + 1):
            ngrams[:, lag] = symbols[start - lag : stop - lag]
        ngrams = ngrams.view("<i8").ravel()[~is_padding[start:stop]]
        yield ngrams, np.clip(offsets - num_yielded, 0, len(ngrams))
        num_yielded += len(ngrams)


def _ngram_suffix(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries


class ContextLevel(NamedTuple):
    """All contexts of one length, with the cost in bits of each observed n-gram and of each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True, eq=False)
class ContextTree:
    """A static PPM model for one language, with levels ordered from the empty context to the longest."""

    levels: tuple[ContextLevel, ...]

    @classmethod
    def of(
        cls, max_order_ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from the highest-order n-gram counts, deriving all lower-order counts from them."""
        levels: list[ContextLevel] = []
        for length in range(order + 1):
            ngrams, ngram_ids = np.unique(
                _ngram_suffix(max_order_ngrams, length + 1), return_inverse=True
            )
            ngram_counts = np.bincount(ngram_ids, counts)
            contexts, context_ids, num_distinct = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, ngram_counts) + num_distinct
            # An escape excludes the bytes seen in this context, so renormalise the shorter context over the rest.
            excluded_prob = np.bincount(
                context_ids, np.exp2(-cls(tuple(levels)).code_lengths(ngrams))
            )
            escape_bits = -np.log2(
                num_distinct
                / totals
                / np.maximum(1 - excluded_prob, np.finfo(float).tiny)
            )
            levels.append(
                ContextLevel(
                    ngrams,
                    -np.log2(ngram_counts / totals[context_ids]),
                    contexts,
                    escape_bits,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte, falling back to a uniform distribution over 256 bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _ngram_suffix(ngrams[pending], length + 1)
            indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted_keys(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


class Language(NamedTuple):
    """A language's context tree, its class prior in bits, and its mean bits per byte on held-out text."""

    name: str
    tree: ContextTree
    prior_bits: float
    usual_bits: float

    @classmethod
    def of(cls, name: str, prior: float, counts: pa.Table, order: int) -> "Language":
        """Build a language from each ``gram``'s total count (``seen``) and its count in held-out texts (``held``)."""
        ngrams, total_counts, held_out_counts = (
            counts[column].to_numpy() for column in ("gram", "seen", "held")
        )
        in_train = total_counts > held_out_counts
        held_out_bits = 8.0
        if in_train.any() and held_out_counts.any():
            train_tree = ContextTree.of(
                ngrams[in_train], (total_counts - held_out_counts)[in_train], order
            )
            held_out_bits = np.average(
                train_tree.code_lengths(ngrams), weights=held_out_counts
            )
        return cls(
            name,
            ContextTree.of(ngrams, total_counts, order),
            -np.log2(prior),
            held_out_bits,
        )


@dataclass(frozen=True, eq=False)
class LanguageGroup:
    """A group of languages, sorted by name, that a task holds in memory together."""

    languages: tuple[Language, ...]
    order: int

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total bits for each text (rows) in each language (columns), and the bytes encoded per text."""
        bits = np.zeros((len(texts), len(self.languages)))
        byte_counts = np.zeros(len(texts))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            # Deduplicate the n-grams so that each is looked up only once.
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(distinct)
            costs = np.empty(len(distinct))
            rows_in_chunk = np.flatnonzero(np.diff(offsets))
            for column, language in enumerate(self.languages):
                costs[sort_order] = language.tree.code_lengths(distinct[sort_order])
                bits[rows_in_chunk, column] += np.add.reduceat(
                    costs.take(indices), offsets[rows_in_chunk]
                )
            byte_counts += np.diff(offsets)
        return bits, byte_counts

    def best(self, texts: pa.Array) -> pa.Array:
        """Return each text's best ``lang``, its ``bits``, its inverse posterior ``odds``, and whether it ``fits``."""
        best_index = np.full(len(texts), len(self.languages))
        min_bits = np.zeros(len(texts))
        odds = np.full(len(texts), np.inf)
        fits = np.zeros(len(texts), bool)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if self.languages and is_valid.any():
            batch_results = map(
                self.code_lengths, slice_by_bytes(texts.drop_null(), BYTES_AT_ONCE // 2)
            )
            bits, byte_counts = map(np.concatenate, zip(*batch_results))
            bits += [language.prior_bits for language in self.languages]
            best_index[is_valid], min_bits[is_valid] = bits.argmin(axis=1), bits.min(
                axis=1
            )
            odds[is_valid] = np.exp2(min_bits[is_valid, None] - bits).sum(axis=1)
            thresholds = np.array(
                [(language.usual_bits + 8) / 2 for language in self.languages]
            )
            fits[is_valid] = (
                min_bits[is_valid]
                <= byte_counts * thresholds[best_index[is_valid]] + GRACE_BITS
            )
        release_arrow_memory()
        names = pa.array(
            [*(language.name for language in self.languages), UNDETERMINED]
        ).take(best_index)
        return pa.StructArray.from_arrays(
            [names, min_bits, odds, fits], ["lang", "bits", "odds", "fits"]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A ``table`` of ``lang`` and pickled ``language``, with the sorted names split into broadcast ``groups``."""

    table: DataFrame
    groups: tuple[tuple[str, ...], ...]
    order: int

    @property
    def languages(self) -> tuple[str, ...]:
        """The names of all trained languages, in sorted order."""
        return tuple(chain.from_iterable(self.groups))

    def group(self, index: int) -> LanguageGroup:
        """Collect one language group from the table to the driver."""
        rows = self.table.filter(col("lang").isin(*self.groups[index])).collect()
        return LanguageGroup(
            tuple(pickle.loads(row.language) for row in sorted(rows)), self.order
        )

    def judge(self, df: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Return ``df``, possibly with ``temp_col`` added, and a column merging ``LanguageGroup.best`` over all groups."""
        spark = df.sparkSession
        prepare_text_workers(spark)
        broadcast_group = spark.sparkContext.broadcast(self.group(0))
        prediction = _predict_best_in_group(broadcast_group)
        for index in range(1, len(self.groups)):
            df = checkpoint_to_parquet(
                df.withColumn(temp_col, prediction), "languages_so_far"
            )
            broadcast_group.destroy()
            broadcast_group = spark.sparkContext.broadcast(self.group(index))
            prediction = _merge_predictions(
                col(temp_col), _predict_best_in_group(broadcast_group)
            )
        return df, prediction


def _predict_best_in_group(broadcast_group: Broadcast) -> Column:
    @arrow_udf("lang string, bits double, odds double, fits boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_group.value.best(texts)

    return predict_language(when(_has_letter(), _valid_text()))


def _merge_predictions(previous: Column, current: Column) -> Column:
    best = when(current.bits < previous.bits, current).otherwise(previous)
    return best.withField(
        "odds",
        sum(
            pred.odds * F.pow(2.0, best.bits - pred.bits)
            for pred in (previous, current)
        ),
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _valid_text() -> Column:
    return to_valid_utf8("text").alias("text")


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = DEFAULT_LANGUAGES
) -> LanguageModel:
    """Train a model per language from ``text`` and ``lang`` only, skipping rows with a null language or no letters."""
    prepare_text_workers(labelled_df.sparkSession)
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).selectExpr(
        "make_valid_utf8(lang) AS lang", "text"
    )
    sample_key = hash_to_uniform("text")
    stats_df = checkpoint(
        valid_df.groupBy("lang").agg(
            count("*").alias("texts"),
            greatest(
                settings.sample_bytes / F.sum(octet_length("text")), F.min(sample_key)
            ).alias("share"),
        )
    )
    (total_texts,) = stats_df.agg(F.sum("texts")).first()
    # Sample by text hash and then deduplicate, so that repeated texts cannot dominate the sample.
    sample_df = (
        size_aware_join(valid_df, stats_df, ["lang"])
        .filter(sample_key <= col("share"))
        .select("lang", _valid_text())
        .distinct()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, is_held_out in product(batch["lang"].unique(), (False, True)):
                lang_texts = batch["text"].filter(
                    pc.and_(
                        pc.equal(batch["lang"], lang),
                        pc.equal(batch["held"], is_held_out),
                    )
                )
                slices = slice_by_bytes(lang_texts, BYTES_AT_ONCE // 2)
                for ngrams, _ in chain.from_iterable(
                    _iter_ngrams(texts, settings.order) for texts in slices
                ):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    langs = pa.repeat(lang, len(counts))
                    yield pa.record_batch(
                        {
                            "lang": langs,
                            "gram": distinct,
                            "seen": counts,
                            "held": counts * is_held_out,
                        }
                    )

    def build_tree(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
        lang, num_texts = (part.as_py() for part in key)
        language = Language.of(
            lang, num_texts / total_texts, counts.sort_by("gram"), settings.order
        )
        return pa.table({"lang": [lang], "language": [pickle.dumps(language)]})

    model_df = checkpoint(
        sample_df.withColumn("held", crc32("text") % HELD_OUT_EVERY == 0)
        .mapInArrow(count_ngrams, "lang string, gram long, seen long, held long")
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"), F.sum("held").alias("held"))
        .join(stats_df, "lang")
        .groupBy("lang", "texts")
        .applyInArrow(build_tree, "lang string, language binary")
    )
    tree_sizes = sorted(model_df.select("lang", F.length("language")).collect())
    return LanguageModel(
        model_df,
        _group_by_size(tree_sizes, get_broadcast_threshold(labelled_df.sparkSession)),
        settings.order,
    )


def _group_by_size(
    sizes: list[tuple[str, int]], max_bytes: int
) -> tuple[tuple[str, ...], ...]:
    """Split names into one or more consecutive groups of at most ``max_bytes``. An oversized entry gets its own group."""
    groups, group_bytes = [[]], 0
    for name, size in sizes:
        if groups[-1] and group_bytes + size > max_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1].append(name)
        group_bytes += size
    return tuple(map(tuple, groups))


def identify_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score``, computed from the full ``text``, overwriting existing columns.

    Ties go to the first language in sorted order. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. All rows are preserved, including duplicates. Only ``text`` is
    used for prediction, no shuffle is needed, and empty input produces empty output.
    """
    temp_col = unused_column_name(df)
    scored_df, prediction = model.judge(df, temp_col)
    return scored_df.withColumns(
        {"lang_pred": prediction.lang, "score": 1 / prediction.odds}
    ).drop(temp_col)


def drop_unidentified(
    df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows in a trained language, filling nulls in ``lang`` with the prediction if that column exists.

    The posterior only compares the trained languages, so a text in none of them can still score 1. In addition
    to meeting ``min_score``, a text's bits per byte must therefore be closer to its language's held-out average
    than to the uncompressed 8, which rejects unknown scripts and noise. Null texts and texts without letters are
    dropped. Duplicate rows get the same result, other columns are unchanged, and empty input produces empty output.
    """
    temp_col = unused_column_name(df)
    scored_df, pred = model.judge(df, temp_col)
    # explode() drops rows with a null array, so a single model evaluation both filters and labels.
    filtered_df = scored_df.withColumn(
        temp_col,
        explode(when(pred.fits & (1 / pred.odds >= min_score), array(pred.lang))),
    )
    return (
        filtered_df.withColumn("lang", coalesce("lang", temp_col))
        if "lang" in df.columns
        else filtered_df
    ).drop(temp_col)
