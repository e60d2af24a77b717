"""End-to-end tests for the corpus pipeline."""

import corpus_pipeline
from jobmart.llm.byte_bpe import ByteBpe, decode_documents
from jobmart.operators.intermediate import materialize
from tests.llm.support import prose, write_corpus
from tests.support import assert_same_rows


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = [prose(seed, 100 + seed) for seed in range(60)]
    benchmark_text = prose(900, 20)
    # The low-quality documents and the password are synthetic test data.
    low_quality = [
        prose(seed, 100 + seed % 60).replace(" ", "$$$ ") for seed in range(100, 130)
    ]
    dirty = [
        clean[0],
        clean[1] + " more",
        f"{prose(200)} {benchmark_text}",
        f"{prose(201, 120)} password=kqzvtwhxbnrm",
    ]
    texts = [*clean, *low_quality, *dirty]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "site", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, int(doc_id < len(clean)))
            for doc_id in range(len(clean) + len(low_quality))
        ],
        benchmark=[(0, benchmark_text)],
    )
    expected = [
        *enumerate(clean),
        (len(texts) - 1, f"{prose(201, 120)} password=[REDACTED]"),
    ]
    decoded = decode_documents(
        corpus_pipeline.run(spark, corpus_dir), ByteBpe.from_rank_file()
    )
    assert_same_rows(decoded, [(doc_id, text.encode()) for doc_id, text in expected])


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    results = {
        name: materialize(stage(spark, docs, odd_corpus))
        for name, stage in corpus_pipeline.STAGES
    }
    dropped_counts = {
        name: docs.count() - result.count() for name, result in results.items()
    }
    assert 0 < dropped_counts.pop("quality_classifier") < docs.count() / 2
    assert dropped_counts == {
        "near_dedup": 4,
        "decontamination": 1,
        "secret_scan": 0,
        "byte_bpe": 0,
    }
    assert all(
        result.schema == docs.schema
        for name, result in results.items()
        if name != "byte_bpe"
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    encoded = corpus_pipeline.run(spark, empty_corpus)
    assert encoded.columns == ["doc_id", "n_tokens", "token_ids"] and encoded.isEmpty()
