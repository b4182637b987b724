"""Token alignment against a plain version that encodes whole texts and compares every pair of tokens."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from samples import ODD_TEXTS, prose
from tallystream.llm.queries import token_alignments
from tallystream.llm.token_alignment import align_tokens, byte_alphabet, count_links, piece_bytes, vocabulary_size

FOLDER = Path(os.environ["TOKENIZER_DIR"])
A_JSON, B_MODEL = (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()


def spans(tokens):
    """(start, stop, id) of tokens given as (id, bytes)."""
    at, out = 0, []
    for i, data in tokens:
        out.append((at, at + len(data), i))
        at += len(data)
    return out


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text."""
    a, b = Tokenizer.from_str(A_JSON), SentencePieceProcessor(model_proto=B_MODEL)
    a.encode_special_tokens = True
    alphabet, names = byte_alphabet(), {i: t for t, i in a.get_vocab().items()}
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ours = [(i, bytes(alphabet[c] for c in names[i])) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        theirs = [(i, piece_bytes(b, i)) for i in b.encode(text or "")]
        if not text or any(b"".join(d for _, d in side) != whole for side in (ours, theirs)):
            ours, theirs = [], []
        ours, theirs = spans(ours), spans(theirs)
        links = [(i, j) for s, e, i in ours for t, f, j in theirs if s < f and t < e]
        cuts = sorted({e for _, e, _ in ours} & {f for _, f, _ in theirs})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in (ours, theirs))
                          for low, high in zip([0, *cuts], cuts))
        aligned.append((len(ours), len(theirs), len(cuts), links, groups))
    counts = Counter(pair for _, _, _, links, _ in aligned for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), groups)
            for n_a, n_b, n_groups, links, groups in aligned]


def texts():
    rng = random.Random(3)
    odd = ["two  spaces", "x\u00a0 y", "x\u00a0  y", "é à … “so” —  b", "a\u3000 b", "x\x1c y", " \n lead", "trail \n ", "▁ ▁▁ x", "don't we'll  's",
           "word " * 400, "naïve 日 本 語  １ ２"]
    return [*ODD_TEXTS, *odd, *odd[:3], *(prose(rng, rng.choice(["en", "de"]), 40) for _ in range(60))]


def test_alignment_equals_a_comparison_of_all_tokens(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", [i]) for i, t in enumerate(rows)], "doc_id long, text string, chunk string, same array<int>")
    counted = count_links(align_tokens(docs.repartition(3), A_JSON, B_MODEL).withColumn("text", F.col("groups")), vocabulary_size(A_JSON))
    found = [tuple(r)[1:] for r in counted.select(
        "key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "text").orderBy("key").collect()]
    assert found == plain_alignment(rows)


def test_small_slices_and_chunks_change_nothing(spark, monkeypatch):
    from tallystream.llm import token_alignment

    docs = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(texts())], "doc_id int, text string").coalesce(1)
    columns = ["key", "n_links", "n_best", "count_sum"]
    whole = Counter(map(tuple, count_links(align_tokens(docs, A_JSON, B_MODEL), 60_000).select(columns).collect()))
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 100)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 1000)
    assert Counter(map(tuple, count_links(align_tokens(docs, A_JSON, B_MODEL), 60_000).select(columns).collect())) == whole


def test_an_empty_table_has_no_alignments(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(docs, A_JSON, B_MODEL), 60_000).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_digests_the_groups(spark, data_dir, tables):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text").collect()
    few = [d for d in docs if d.text is None or len(d.text) < 300]
    found = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) for r in token_alignments(spark, f"{data_dir}/{tables}").collect())
    plain = plain_alignment([d.text for d in few])
    want = Counter((d.doc_id, *p[:4], hashlib.sha256(p[6].encode()).hexdigest() if p[6] else "") for d, p in zip(few, plain))
    assert few and sum(found.values()) == len(docs) and not want - found
