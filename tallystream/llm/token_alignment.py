"""Aligning the tokens that two tokenizers make of the same text, and counting their links in a corpus.

A is a byte-level BPE tokenizer, B a SentencePiece model that puts a space before every text; A gets that
space, too. Places where tokens of both end cut a text into groups. A token of A and one of B are linked
where their bytes overlap.

Most groups are one token on each side. Which token of B has the bytes of a token of A is known before any
text is read, so such links are counted in a vector as long as A's vocabulary. Only the pairs of other links
are shuffled, once for each chunk of texts that holds them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.text_batches import quoted, slices
from tallystream.llm.token_shards import WordEncoder
from tallystream.session import new_run_dir

#: Text bytes aligned at once; text bytes whose distinct pairs are looked up together; and what a row adds to them.
SLICE_BYTES, CHUNK_BYTES, ROW_BYTES = 4 << 20, 64 << 20, 100

#: A pair is one number, with the token of B in its last bits: enough for a million pieces.
PIECE_BITS = 20
PIECES = (1 << PIECE_BITS) - 1

#: First bytes of the characters from U+1680, U+2000, U+2040 and U+3000 on, among which are white ones.
_MAYBE_WHITE = [(0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80)]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_size(tokenizer_json: str) -> int:
    """One more than the highest id of a tokenizer for the tokenizers library, from its file's content."""
    stated = json.loads(tokenizer_json)
    return 1 + max([*stated["model"]["vocab"].values(), *(t["id"] for t in stated["added_tokens"])])


def piece_bytes(model, i: int) -> bytes:
    """The bytes that a piece of a SentencePiece model stands for; those without text stand for none."""
    if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
        return b""
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def cut_before_spaces(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Cut texts before each run of white space that begins with a space.

    Returns where each text's words start (one entry more than texts), and all words. Neither tokenizer
    has a token that goes on from another character to a space, so words can be encoded alone.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = (offsets - offsets[0]).astype(np.int64)
    before = [np.concatenate((np.full(n, 0x20, np.uint8), data))[: len(data)] for n in (1, 2, 3)]
    white = (before[0] <= 0x20) | ((before[1] == 0xC2) & ((before[0] == 0x85) | (before[0] == 0xA0)))
    for first, second in _MAYBE_WHITE:
        white |= (before[2] == first) & (before[1] == second)
    cuts = np.union1d(np.flatnonzero((data == 0x20) & ~white), bounds)
    words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(data))
    return np.searchsorted(cuts, bounds), words


def _joined(values: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """The texts of each run of values, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values), separator)


def _with_zero(ends: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], ends))


class Aligner:
    """Aligns texts word by word, equal words once."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = WordEncoder(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.tokenizer.encode_special_tokens = True  # in a text they are plain text
        alphabet, names = byte_alphabet(), self.a.tokenizer.get_vocab()
        a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            a_bytes[i] = bytes(alphabet[c] for c in name)
        b_bytes = [piece_bytes(self.b, i) for i in range(self.b.vocab_size())]
        if any(b" " in p.lstrip(b" ") for p in b_bytes):
            raise ValueError("a piece of the model goes on from another character to a space")
        # Single bytes come first, as a piece that is a character is used before its byte.
        order = sorted(range(len(b_bytes)), key=lambda i: not self.b.is_byte(i))
        by_bytes = {b_bytes[i]: i for i in order if b_bytes[i]}
        self.same = np.array([by_bytes.get(t, -1) for t in a_bytes], np.int64)
        self.space = self.b.piece_to_id("▁")
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())

    def _exact(self, words: pa.Array, sizes: np.ndarray, ids: np.ndarray, table: pa.Array) -> np.ndarray:
        """Whether each word's tokens have just the bytes of the word."""
        data = table.take(pa.array(ids))
        places = np.frombuffer(data.buffers()[1], np.int32)[: len(ids) + 1][_with_zero(np.cumsum(sizes))]
        own = pa.BinaryArray.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(places.tobytes()), data.buffers()[2]])
        return pc.equal(own, words.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def words(self, words: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Per distinct word: tokens, groups and links; its links' pairs; and its groups as text.

        A word whose tokens do not give its bytes back has ``right`` false and no links.
        """
        texts = words.to_pylist()
        a_sizes, a_ids = self.a(texts)
        # The model puts a space before every text but an empty one.
        lists = [ids or [self.space] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        b_sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        b_ids = np.fromiter((i for ids in lists for i in ids), np.int64, int(b_sizes.sum()))
        a_ids = a_ids.astype(np.int64)
        right = self._exact(words, a_sizes, a_ids, self.a_bytes) & self._exact(words, b_sizes, b_ids, self.b_bytes)
        a_ids, b_ids = a_ids[np.repeat(right, a_sizes)], b_ids[np.repeat(right, b_sizes)]
        a_sizes, b_sizes = a_sizes * right, b_sizes * right

        lengths = [pc.binary_length(t).to_numpy().astype(np.int64) for t in (self.a_bytes, self.b_bytes)]
        a_ends, b_ends = np.cumsum(lengths[0][a_ids]), np.cumsum(lengths[1][b_ids])
        # Between two neighbouring ends lie one token of A and one of B: that is a link.
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closes = (a_ends[a_at] == ends) & (b_ends[b_at] == ends)
        word_ends = _with_zero(a_ends)[np.cumsum(a_sizes)]
        link_stops = np.searchsorted(ends, word_ends, side="right")
        group_stops = _with_zero(np.cumsum(closes))[link_stops]

        sides = [
            _joined(pa.array(ids).cast(pa.string()), _with_zero(at[closes] + 1), ",") for ids, at in ((a_ids, a_at), (b_ids, b_at))
        ]
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), _with_zero(group_stops), ";")
        pairs = a_ids[a_at] << PIECE_BITS | b_ids[b_at]
        return {"right": right, "n_a": a_sizes, "n_b": b_sizes, "n_groups": np.diff(group_stops, prepend=0),
                "n_links": np.diff(link_stops, prepend=0), "pairs": pairs, "groups": groups}

    def texts(self, texts: pa.StringArray) -> dict[str, np.ndarray | pa.Array]:
        """Per text: tokens, groups and links, the groups as text, and its distinct pairs with their number."""
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        starts, words = cut_before_spaces(spaced)
        coded = words.dictionary_encode()
        codes, found = coded.indices.to_numpy(), self.words(coded.dictionary)
        text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
        wrong = np.bincount(text_of, ~found["right"][codes], len(texts)) > 0
        codes, text_of = codes[~wrong[text_of]], text_of[~wrong[text_of]]
        starts = _with_zero(np.cumsum(np.bincount(text_of, minlength=len(texts))))
        out = {n: np.bincount(text_of, found[n][codes], len(texts)).astype(np.int64) for n in ("n_a", "n_b", "n_groups", "n_links")}
        out["groups"] = _joined(found["groups"].take(pa.array(codes)), starts, ";")

        links = pa.ListArray.from_arrays(pa.array(_with_zero(np.cumsum(found["n_links"])), pa.int32()), pa.array(found["pairs"]))
        pairs = links.take(pa.array(codes)).flatten().to_numpy()
        space = len(self.a_bytes) << PIECE_BITS
        keys, times = np.unique(np.repeat(text_of, found["n_links"][codes]) * space + pairs, return_counts=True)
        at, pairs = np.divmod(keys, space)
        a = pairs >> PIECE_BITS
        same = self.same[a] == pairs & PIECES
        for name, kept, values in (("same", same, a.astype(np.int32)), ("other", ~same, pairs)):
            ends = pa.array(_with_zero(np.cumsum(np.bincount(at[kept], minlength=len(texts)))), pa.int32())
            for column, numbers in ((name, values[kept]), (f"{name}_times", times[kept].astype(np.int32))):
                out[column] = pa.ListArray.from_arrays(ends, pa.array(numbers))
        return out


def align_tokens(docs: DataFrame, a_json: str, b_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_a, n_b, n_groups, n_links, its groups as text, and what ``count_links`` needs.

    ``a_json`` and ``b_model`` are the contents of the tokenizers' files. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that either tokenizer does not give back byte for
    byte, have no tokens: zeros and an empty text. Every row stays, whatever its key; other columns do not.
    """
    rows = docs.select(quoted(key).alias("key"), quoted(text).alias("text"))
    numbers, ids = T.LongType(), T.ArrayType(T.IntegerType())
    outputs = {"n_a": numbers, "n_b": numbers, "n_groups": numbers, "n_links": numbers, "groups": T.StringType(),
               "same": ids, "same_times": ids, "other": T.ArrayType(numbers), "other_times": ids}
    schema = T.StructType([rows.schema["key"], T.StructField("chunk", numbers), *(T.StructField(*o) for o in outputs.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, chunk, size = Aligner(a_json, b_model), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                texts = pc.fill_null(part.column(1).cast(pa.string()), "")
                size += pc.sum(pc.binary_length(texts)).as_py() + ROW_BYTES * len(texts)
                found = aligner.texts(texts)
                columns = [part.column(0), pa.array(np.full(len(texts), chunk)), *(found[n] for n in outputs)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)
                if size > CHUNK_BYTES:
                    chunk, size = chunk + 1, 0

    return rows.mapInArrow(run, schema)


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    """(token of A, n) rows as a vector over A's vocabulary, which bounds what the driver gets."""
    found, vector = counts.toPandas(), np.zeros(size, np.int64)
    vector[found.iloc[:, 0].to_numpy(np.int64)] = found.iloc[:, 1]
    return vector


def count_links(aligned: DataFrame, a_size: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, from how many documents link each pair of ids.

    ``n_best`` counts the links whose pair is the commonest of its token of A, ties included, ``count_sum``
    adds up the counts of all links. ``a_size`` is the size of A's vocabulary. The aligned documents are
    written to the shared folder first, without their texts; other columns that they have got stay.
    """
    spark, folder = aligned.sparkSession, new_run_dir(aligned.sparkSession, "token-links")
    aligned.drop("groups").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")

    def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(a_size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=a_size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["a", "n"])

    same = documents.select("same").mapInArrow(count_same, "a long, n long").groupBy("a").agg(F.sum("n"))
    same_counts = _vector(same, a_size)
    in_chunk = documents.select("chunk", F.explode("other").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("n"))
    in_chunk.select("chunk", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("n")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    best = np.maximum(same_counts, _vector(pairs.groupBy(F.shiftright("pair", PIECE_BITS)).agg(F.max("n")), a_size))

    kept = [c for c in documents.columns if c not in ("chunk", "same", "same_times", "other", "other_times")]
    schema = documents.select(*kept).schema.add("n_best", T.LongType()).add("count_sum", T.LongType())

    def look_up(docs: pa.Table, counted: pa.Table) -> pa.Table:
        order = np.argsort(counted["pair"].to_numpy())
        known, counts = counted["pair"].to_numpy()[order], counted["n"].to_numpy()[order]
        n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
        for name in ("same", "other"):
            lists, times = docs[name].combine_chunks(), docs[f"{name}_times"].combine_chunks().flatten().to_numpy()
            ids, at = lists.flatten().to_numpy(), np.repeat(np.arange(len(docs)), pc.list_value_length(lists))
            n = same_counts[ids] if name == "same" else counts[np.searchsorted(known, ids)]
            tokens = ids if name == "same" else ids >> PIECE_BITS
            np.add.at(n_best, at, times * (n == best[tokens]))
            np.add.at(count_sum, at, times * n)
        return docs.select(kept).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    return documents.groupBy("chunk").cogroup(pairs.groupBy("chunk")).applyInArrow(look_up, schema)
