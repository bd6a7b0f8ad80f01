"""Tests that invalid UTF-8 bytes are decoded as U+FFFD. The malformed text used here is synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit

from funnelcast.llm import queries
from funnelcast.llm.chat_format import format_conversations, extract_loss_texts
from funnelcast.llm.exact_dedup import find_exact_duplicates
from funnelcast.llm.html_extraction import PRIOR_MODEL, extract_main_text
from funnelcast.llm.language_id import fit_language_model, identify_languages
from funnelcast.llm.mixing import assign_round_robin_weights, plan_mix
from funnelcast.llm.packing import pack_documents
from funnelcast.llm.simhash import find_near_duplicates
from funnelcast.llm.token_counts import count_tokens
from funnelcast.llm.tokenizer import resolve_tokenizer_path
from funnelcast.llm.warc import read_captures, write_archives
from tests.llm.samples import documents
from tests.support import assert_same_rows

MALFORMED_BYTES = b"caf\xe9 \xff au lait\xf0"
REPAIRED_TEXT = MALFORMED_BYTES.decode(errors="replace")


@pytest.fixture
def broken(spark):
    return (
        spark.range(2, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", lit(MALFORMED_BYTES).cast("string"))
    )


def test_tokens_match_repaired_text(spark, broken):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    repaired_df = documents(spark, [(0, REPAIRED_TEXT), (1, REPAIRED_TEXT)])
    assert_same_rows(
        *(
            count_tokens(df, path).select("doc_id", "n_tokens")
            for df in (broken, repaired_df)
        )
    )
    assert_same_rows(
        *(
            pack_documents(df, path, queries.PACKING_SETTINGS)
            for df in (broken, repaired_df)
        )
    )


def test_loss_mask_stays_aligned_with_targets(broken):
    windows_df = format_conversations(
        broken.selectExpr(
            "1L AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
        )
    )
    assert_same_rows(
        windows_df.select(extract_loss_texts(col("text"), col("loss_spans"))),
        [([REPAIRED_TEXT, REPAIRED_TEXT],)],
    )


def test_language_model_repairs_malformed_labels(broken):
    model = fit_language_model(broken.withColumn("lang", col("text")))
    assert_same_rows(
        identify_languages(broken, model).select("lang_pred"), [(REPAIRED_TEXT,)] * 2
    )


def test_warc_round_trip_repairs_url_and_preserves_payload(broken, tmp_path):
    pages_df = broken.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    write_archives(pages_df, str(tmp_path))
    records_df = read_captures(pages_df, str(tmp_path)).select("url", "payload")
    assert_same_rows(
        records_df, [(REPAIRED_TEXT.replace(" ", "%20"), MALFORMED_BYTES)] * 2
    )


def test_html_extraction_returns_repaired_text(broken):
    pages_df = broken.select(concat(lit("<p>"), "text").alias("html"))
    assert_same_rows(
        extract_main_text(pages_df, PRIOR_MODEL),
        [(REPAIRED_TEXT, len(REPAIRED_TEXT))] * 2,
    )


def test_deduplication_and_word_counts_handle_malformed_text(broken):
    assert_same_rows(
        find_exact_duplicates(broken).select("doc_id", "keep_id"), [(0, 0), (1, 0)]
    )
    assert_same_rows(
        find_near_duplicates(broken).select("doc_id", "component_id"), [(0, 0), (1, 0)]
    )
    web_df = broken.withColumn("source", lit("web"))
    assert_same_rows(
        plan_mix(web_df, assign_round_robin_weights(web_df, [1])).select(
            "size", "taken"
        ),
        [(4, 4)] * 2,
    )
