"""The stages from raw documents to token ids, over odd rows and over no rows."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import bpe

needs_vocabulary = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture
def tables(spark, odd_texts, tmp_path):
    """A function that writes documents, and a benchmark with a passage of one of them, as tables."""
    def write(docs):
        root = f"file://{tmp_path}/tables"
        docs.write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(1, " ".join(odd_texts[10].split()[:3000])), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        return root
    return write


@needs_vocabulary
def test_odd_documents_pass_every_stage(spark, odd_docs, odd_texts, tables):
    root = tables(odd_docs)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    gone = {i for i, t in enumerate(odd_texts) if not any(c.isalpha() for c in t or "")} | {4, 5, 10}  # no letters; copies; benchmark text
    assert not gone & set(rows) and {3, 6, 14} <= set(rows)
    words = bpe.Vocabulary(bpe.vocabulary_text())
    texts = {i: words.decode(np.frombuffer(r.token_ids, "<u4")) for i, r in rows.items()}
    assert {i: r.text for i, r in rows.items()} == texts  # each document comes with what its ids decode to
    assert texts[3] == odd_texts[3] and all(r.n_tokens == len(r.token_ids) // 4 for r in rows.values())
    if 13 in texts:
        assert "a.b@mail" not in texts[13] and "<EMAIL>" in texts[13]


@needs_vocabulary
def test_no_documents_give_no_token_ids(spark, no_docs, tables):
    assert corpus_pipeline.run(spark, tables(no_docs)).count() == 0
