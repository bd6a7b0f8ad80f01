import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from funnelcast.llm import language_id, queries
from funnelcast.llm.language_id import (
    LanguageSettings,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from funnelcast.operators.skew import BROADCAST_BYTES_SETTING
from funnelcast.sources.tables import read_table
from tests.llm.samples import (
    documents,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_data_dir, get_physical_plan, settings

# Two synthetic languages with different alphabets.
ALPHABETS = {"aa": "aeinorst", "bb": "aéüközst"}
TRAINING_ROWS = [
    (i, random_text(60, i, ALPHABETS[lang]), lang)
    for i, lang in enumerate(["aa", "bb"] * 5)
]
ORDER = 3


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(20, "unlabelled words", None), (21, None, "cc"), (22, "123", "cc")]
    return fit_language_model(
        with_colliding_columns(documents(spark, TRAINING_ROWS + ignored_rows)),
        LanguageSettings(order=ORDER),
    )


def steps(text: str):
    encoded = (
        b" " * ORDER
        + re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())[1:]
    )
    return [(encoded[i - ORDER : i], encoded[i]) for i in range(ORDER, len(encoded))]


def reference_bits(text: str, lang: str) -> float:
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        step
        for _, train_text, label in TRAINING_ROWS
        if label == lang
        for step in steps(train_text)
    ):
        for start in range(ORDER + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in steps(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(ORDER + 1))
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("stretch", [17, 2**21])
def test_code_lengths_match_reference(model, stretch, monkeypatch):
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", stretch)
    texts = [
        random_text(40, 99),
        "",
        "!!",
        random_text(30, 98, ALPHABETS["bb"]).upper(),
        "  語言, x9y\0 ",
        TRAINING_ROWS[0][1],
        "?",
    ]
    expected = [reference_bits(text, lang) for text in texts for lang in ALPHABETS]
    assert model.languages == tuple(ALPHABETS)
    assert model.group(0).code_lengths(pa.array(texts))[0].ravel() == pytest.approx(
        expected
    )


def test_classifies_edge_cases_by_full_text_only(spark, model):
    mixed_text = random_text(3_000, 1) + " " + random_text(400_000, 2, ALPHABETS["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "42 … !"),
        (4, random_text(9, 50), "bb"),
        (4, random_text(9, 50), "bb"),
        (None, mixed_text),
    ]
    df = with_colliding_columns(documents(spark, rows))
    predictions_df = identify_languages(df, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)"
    )
    assert get_physical_plan(predictions_df).count("identify(") == 1
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "aa", 1.0),
        (4, "aa", 1.0),
        (None, "bb", 1.0),
    ]
    assert_same_rows(predictions_df, expected)
    identified_df = drop_unidentified(df, model)
    assert identified_df.columns == df.columns
    assert_same_rows(
        identified_df.select("doc_id", "score"),
        [(4, "clash"), (4, "clash"), (None, "clash")],
    )


def test_ties_resolve_to_first_language_and_sampling_keeps_every_language(spark):
    df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    predictions_df = identify_languages(
        df, fit_language_model(df, LanguageSettings(sample_bytes=0))
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("yy", 0.5)] * 2)


def test_multi_group_model_learns_all_languages_and_matches_single_group_model(spark):
    alphabets = {
        f"l{i:02}": "".join(random.Random(i).sample(string.ascii_lowercase, 7))
        for i in range(70)
    }
    word_counts = dict.fromkeys(alphabets, 3_000) | {"l41": 40}
    train_df = documents(
        spark,
        [
            (0, random_text(word_counts[lang], 0, letters), lang)
            for lang, letters in alphabets.items()
        ],
    )
    held_out = [
        (0, random_text(60, 1, letters), lang) for lang, letters in alphabets.items()
    ] + [(1, "a"), (2, None)]
    held_out = with_colliding_columns(documents(spark, held_out))
    with settings(spark, {BROADCAST_BYTES_SETTING: "5000000"}):
        multi_group_model = fit_language_model(train_df)
    single_group_model = fit_language_model(train_df)
    assert multi_group_model.languages == tuple(alphabets) and len(
        single_group_model.groups
    ) == 1 < len(multi_group_model.groups)
    predictions_df = identify_languages(held_out, multi_group_model)
    assert all(
        row.lang_pred == row.lang
        for row in predictions_df.filter("doc_id = 0").collect()
    )
    assert_same_rows(predictions_df, identify_languages(held_out, single_group_model))
    assert_same_rows(
        drop_unidentified(held_out, multi_group_model),
        drop_unidentified(held_out, single_group_model),
    )


def test_drops_unknown_scripts_and_noise_but_keeps_sample_documents(spark):
    sample_df = read_table(spark, get_data_dir("sf0.01"), "documents")
    model = fit_language_model(sample_df.filter("doc_id % 2 = 0"))
    french_text = next(
        row["text"]
        for row in read_sample_rows("documents")
        if row["lang"] == "fr" and row["n_chars"] > 500
    )
    # Synthetic Russian, Chinese and keyboard noise.
    unknown_texts = [
        "Сегодня мы долго гуляли по парку",
        "今天我们在公园里散步了很久",
        random_text(30, 1, "qwertzxcvbnmjk"),
    ]
    identified_df = drop_unidentified(
        documents(spark, [(0, text, None) for text in (*unknown_texts, french_text)]),
        model,
    )
    assert get_physical_plan(identified_df).count("identify(") == 1
    assert_same_rows(identified_df.select("text", "lang"), [(french_text, "fr")])
    assert drop_unidentified(sample_df, model).count() >= 0.995 * sample_df.count()


def test_identifies_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    predictions = queries.language_id(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "words")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
