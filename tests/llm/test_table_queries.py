"""What the queries over whole tables derive from their operators, next to plain Python."""

import os
import zlib
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

from tallystream.llm import queries


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_token_counts_sizes_and_limit(spark, tables, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    counts = {k: len(library.encode(t)) for k, t in texts.items()}
    found = sorted(map(tuple, queries.document_token_counts(spark, tables).collect()))
    assert found == sorted((k, len(t.encode()), counts[k], counts[k] > 4096) for k, t in texts.items())


def test_shards_keep_sizes_and_checksums(spark, tables, texts):
    found = queries.document_shards(spark, tables).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (k, len(t.encode()) + 8, zlib.crc32(t.encode())) for k, t in texts.items())
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_quality_is_judged_on_held_out_documents(spark, tables, texts):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    found = queries.document_quality(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in found} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in texts}
    assert all(r.predicted == (r.score >= 0.3) for r in found)
    judged = [r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(judged) >= 0.9 * len(judged) > 0
