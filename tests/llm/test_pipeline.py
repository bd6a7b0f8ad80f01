from collections import Counter

import pytest

import corpus_pipeline
from funnelcast.llm.stages import compute_input_version
from funnelcast.runtime import checkpoint_to_parquet
from tests.llm.samples import (
    documents,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import get_data_dir


def run_stages(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = checkpoint_to_parquet(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_drops_only_expected_rows(spark):
    clean_rows = [
        (i, random_text(300, i), "en", ("web", "books", None)[i % 3]) for i in range(60)
    ]
    long_text = random_text(30_000, 99)
    edge_cases = [
        (100, None),
        (101, ""),
        (102, "1 2 3"),
        (103, clean_rows[0][1]),
        (104, long_text, None),
        (105, long_text + " end"),
    ]
    df = with_colliding_columns(
        documents(
            spark,
            [*clean_rows, clean_rows[1], *edge_cases, (None, random_text(50, 98))],
        )
    )
    results = run_stages(spark, df)
    id_counts = {
        name: Counter(row.doc_id for row in result.select("doc_id").collect())
        for name, result in results.items()
    }
    deduped_ids = Counter([*range(60), 104, None])
    assert all(result.columns == df.columns for result in list(results.values())[:-1])
    assert id_counts["language_id"] == deduped_ids + Counter([1, 103, 105])
    assert id_counts["exact_dedup"] == deduped_ids + Counter([105])
    assert id_counts["simhash_dedup"] == deduped_ids
    assert set(id_counts["source_mixing"]) < set(deduped_ids) and max(
        id_counts["source_mixing"].values()
    ) in (2, 3)
    assert (
        Counter(row.doc_id for row in results["packing"].filter("start = 0").collect())
        == id_counts["source_mixing"]
    )


def test_sample_corpus_is_deduplicated_and_packed_into_full_sequences(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    pieces = corpus_pipeline.run(spark, get_data_dir("sf0.01")).collect()
    packed_ids = {piece.doc_id for piece in pieces}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 2
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_every_stage_handles_empty_corpus(spark):
    assert all(
        result.isEmpty() for result in run_stages(spark, documents(spark, [])).values()
    )


def test_failed_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_path = str(tmp_path / "documents.parquet")
    calls = []
    documents(spark, [(1, "one two"), (2, "three")]).write.parquet(input_path)

    def passthrough_stage(spark, docs, sf_dir):
        calls.append("sound")
        return docs

    def fail_once_stage(spark, docs, sf_dir):
        calls.append("failing_once")
        return (
            docs
            if len(calls) > 2
            else docs.filter("assert_true(doc_id < 2, 'stopped') IS NULL")
        )

    stages = [
        ("sound", passthrough_stage),
        ("failing_once", fail_once_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    argv = [str(tmp_path), str(tmp_path / "out")]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["sound", "failing_once", "failing_once"]
    (sequence,) = spark.read.parquet(capsys.readouterr().out.splitlines()[-1]).collect()
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        5,
        [1, 2],
        [0, 3],
    )

    original_version = compute_input_version(spark.read.parquet(input_path))
    documents(spark, [(3, "four")]).write.mode("append").parquet(input_path)
    assert compute_input_version(spark.read.parquet(input_path)) != original_version
