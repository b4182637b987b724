import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallystream.llm.perfect_hash import PerfectHash
from tallystream.llm.subwords import decode_pieces, encode_sampled, piece_weights
from tallystream.llm.token_shards import ShardReader, read_documents, write_shards
from tallystream.session import new_run_dir
from samples import ODD_TEXTS, labelled_texts

TEXTS = ODD_TEXTS + [r[1] for r in labelled_texts(40)]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_pieces_decode_to_the_text(spark, model):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, Piece_ids string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_sampled(docs, model)
    for r in decode_pieces(encoded, model).collect():
        assert r.decoded == (r.text or "")
        assert library.decode(r.piece_ids) == (r.text or "")
    assert decode_pieces(encoded.limit(0), model).count() == 0


def test_uneven_spaces_cut_a_text_into_as_many_words(spark, model):
    from tallystream.llm.text_batches import cut_before_spaces

    texts = pa.array(["left out", "", "a  b\n c ", None, "  a", " "], pa.string()).fill_null("").slice(1)
    starts, codes, words = cut_before_spaces(texts)
    assert [[words[c] for c in codes[a:b]] for a, b in zip(starts, starts[1:])] == [
        [""], ["a", "  b\n", " c", " "], [""], ["  a"], [" "]]


def test_columns_with_names_used_within_stay(spark, model):
    docs = spark.createDataFrame([(1, "some text", "mine")], "doc_id long, text string, _ROW_key string")
    assert encode_sampled(docs, model).drop("piece_ids").collect() == docs.collect()


def test_draws_follow_key_and_seed_alone(spark, model):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    once = {r.doc_id: r.piece_ids for r in encode_sampled(docs.repartition(1), model).collect()}
    again = {r.doc_id: r.piece_ids for r in encode_sampled(docs.repartition(7), model).collect()}
    other = {r.doc_id: r.piece_ids for r in encode_sampled(docs, model, seed=1).collect()}
    assert once == again != other


def test_segmentations_are_drawn_by_their_weight(spark, model):
    weights = piece_weights(sentencepiece.SentencePieceProcessor(model_proto=model), 0.5)

    def paths(word):
        if not word:
            return {(): 1.0}
        return {(weights[word[:k]][0], *rest): weights[word[:k]][1] * w for k in range(1, len(word) + 1)
                if word[:k] in weights for rest, w in paths(word[k:]).items()}

    expected = paths(" then")
    docs = spark.range(20000).selectExpr("id AS doc_id", "'then' AS text")
    drawn = Counter(tuple(r.piece_ids) for r in encode_sampled(docs, model, sharpness=0.5).select("piece_ids").collect())
    for path, weight in expected.items():
        assert abs(drawn[path] / 20000 - weight / sum(expected.values())) < 0.015


def test_shards_give_back_every_document(spark):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(content)
    rows = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(6, "same key"), (6, "same key"), (None, "no key")]
    folder = new_run_dir(spark, "shards-test")
    write_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), content, folder)
    found = sorted(read_documents(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.key for r in found] == [k for k, _ in expected]
    start = 0
    for r in found:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids[-1] == 2
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    encoded = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for k, t in rows)
    assert Counter((r.key, tuple(r.ids)) for r in found) == encoded
    path = next(Path(folder.removeprefix("file:")).glob("*.ids"))
    with pytest.raises(KeyError):
        ShardReader(str(path)).find(np.arange(50, dtype=np.uint64))


def test_shards_of_an_empty_table(spark):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    folder = new_run_dir(spark, "shards-test")
    write_shards(spark.createDataFrame([], "doc_id long, text string"), content, folder)
    assert read_documents(spark, folder).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 30000])
def test_perfect_hash_numbers_its_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64))
    built = PerfectHash.build(keys)
    packed = PerfectHash.unpacked(built.sizes(), built.packed())
    assert np.array_equal(np.sort(packed(keys)), np.arange(len(keys)))
