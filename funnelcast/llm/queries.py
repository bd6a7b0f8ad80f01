"""Queries that apply each corpus operator, with production settings, to a full table in a Parquet data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit

from funnelcast.llm.best_fit_packing import BestFitSettings, pack_best_fit
from funnelcast.llm.chat_format import (
    compute_conversation_digests,
    format_conversations,
)
from funnelcast.llm.conversation_repair import repair_conversations, build_repair_report
from funnelcast.llm.embedding_dedup import find_similar_vectors
from funnelcast.llm.exact_dedup import find_exact_duplicates
from funnelcast.llm.hard_negatives import mine_hard_negatives
from funnelcast.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    derive_labels_from_markup,
)
from funnelcast.llm.language_id import fit_language_model, identify_languages
from funnelcast.llm.mixing import assign_round_robin_weights, plan_mix
from funnelcast.llm.packing import PackingSettings, pack_documents
from funnelcast.llm.simhash import find_near_duplicates
from funnelcast.llm.token_counts import count_tokens
from funnelcast.llm.tokenizer import resolve_tokenizer_path
from funnelcast.llm.warc import read_captures, write_archives
from funnelcast.runtime import new_work_dir
from funnelcast.sources.tables import read_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_SETTINGS = PackingSettings(end_id=1, capacity=2048)
SOURCE_WEIGHTS = (1, 2, 3)
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
BEST_FIT_SETTINGS = BestFitSettings(end_id=2, capacity=1024)
ANCHOR_FILTER = "vec_id % 50 = 0"

CHAT_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256,
       length(targets) AS loss_chars, sha256(targets) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS everything,
           coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS targets
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id
)
"""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS written,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normalised ORDER BY written DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""

TRIPLETS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
           list_dot_product(anchor.whole, other.whole)::BIGINT AS score
    FROM (FROM vectors WHERE {ANCHOR_FILTER}) anchor JOIN vectors other ON anchor.vec_id <> other.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""


def chat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation and hash the turns and loss targets read back from its windows."""
    return compute_conversation_digests(
        format_conversations(read_table(spark, sf_dir, "conversations"))
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose markup identifies the article."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_content_model(derive_labels_from_markup(pages)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "occurrence",
        "token_ids",
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        PACKING_SETTINGS,
    )
    return with_checksums(pieces).drop("token_ids")


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix with round-robin source weights of 1, 2 and 3."""
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from model training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives, read each record back through the index, and return its metadata."""
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = new_work_dir(spark, "archives")
    write_archives(pages, archive_dir)
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return read_captures(pages, archive_dir).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        PACKING_SETTINGS.capacity,
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of near-duplicates with the same label."""
    return find_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def repair_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each conversation's structural errors, the minimum-cost edits to fix them, and a digest of the result."""
    return build_repair_report(
        repair_conversations(read_table(spark, sf_dir, "conversations"))
    )


def triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use every 50th vector as an anchor and mine its nearest positives among all vectors, each with hard negatives."""
    return mine_hard_negatives(
        read_table(spark, sf_dir, "embeddings"), expr(ANCHOR_FILTER)
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return piece positions from best-fit packing, which splits only documents longer than one sequence."""
    pieces = pack_best_fit(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        BEST_FIT_SETTINGS,
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
