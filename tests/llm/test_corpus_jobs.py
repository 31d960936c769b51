"""The corpus jobs over a small folder: their columns, folds and rows."""

import zlib

import numpy as np
import pytest
from corpus import ODD, documents, words

from fundscope.llm import jobs

COLUMNS = {
    "language_id": ["doc_id", "held_out", "lang_pred", "score"],
    "toxicity": ["doc_id", "held_out", "score", "predicted"],
    "source_mix": ["doc_id", "size", "source_size", "target", "taken"],
    "quality_rules": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "near_documents": ["doc_id"],
    "packed_sequences": ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    "repeated_passages": ["doc_id", "n_words", "n_removed", "kept_sha256"],
    "middle_examples": ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"],
    "near_vectors": ["vec_id", "n_links", "component_id", "kept"],
    "nearest_vectors": ["query_id", "rank", "vec_id", "score"],
    "page_texts": ["page_id", "text"],
    "web_archives": ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [*ODD, *(" ".join(words(60, i)) for i in range(60))]
    documents(spark, texts, ["xa", "xb"] * 35, ["s", None] * 35).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(10, 70)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    x = np.random.default_rng(1).normal(size=(100, 8))
    spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame([(i, f"http://h/{i}", f"<p>{t}") for i, t in enumerate(texts)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, small, name):
    found = getattr(jobs, name)(spark, small)
    assert found.columns[:len(COLUMNS[name])] == COLUMNS[name]
    rows = found.collect()
    key = found.columns[0]
    expected = {"vec_id": 100, "query_id": 2}.get(key, 70)
    assert len({r[key] for r in rows}) == expected and (name in ("packed_sequences", "nearest_vectors") or len(rows) == expected)
    if "held_out" in found.columns:
        parts, out = {"language_id": (4, 2), "toxicity": (3, 1)}[name]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == out) for r in rows)
