"""Sampled SentencePiece segmentations, and decoding them.

All ways to spell a word with the model's pieces form a lattice. A forward pass sums the weights of the
paths to each position; a segmentation is then drawn from the end backwards in proportion to those sums.
The draws depend only on the row's key, the seed and the place in the text, so a rerun, or a run over
other partitions, gives the same pieces. Subword sampling of this kind regularises training.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.text_batches import append_columns, cut_before_spaces, free_name, quoted
from tallystream.llm.token_counts import SPACE, normal_pieces

#: Distinct words whose lattices are in memory together.
WORDS_AT_ONCE = 12_000


def piece_weights(processor: sentencepiece.SentencePieceProcessor, sharpness: float) -> dict[str, tuple[int, float]]:
    """Id and weight of each piece, its text with plain spaces.

    Unigram models store log probabilities. BPE models store the negated merge rank r instead, for which
    1 / (r + 2) stands in. ``sharpness`` is the power that the weights are raised to.
    """
    pieces = normal_pieces(processor)
    scores = {p: processor.get_score(i) for p, i in pieces.items()}
    ranked = all(s == int(s) for s in scores.values())
    logs = {p: -np.log(2 - max(s, -1e6)) if ranked else s for p, s in scores.items()}
    return {p.replace(SPACE, " "): (i, float(np.exp(sharpness * logs[p]))) for p, i in pieces.items()}


class PieceLattice:
    """The model's pieces as a prefix tree, and the lattices that they form over words."""

    def __init__(self, model: bytes, sharpness: float) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = piece_weights(processor, sharpness)
        self.chars = np.array(sorted({ord(c) for p in pieces for c in p} | {*range(128)}), np.int64)
        symbol = {chr(c): i for i, c in enumerate(self.chars)}
        numbers, children = {"": 0}, {}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in numbers:
                    children[numbers[piece[: k - 1]] * len(symbol) + symbol[piece[k - 1]]] = len(numbers)
                    numbers[piece[:k]] = len(numbers)
        self.keys = np.array(sorted(children), np.int64)
        self.children = np.array([children[k] for k in self.keys.tolist()], np.int64)
        self.ids = np.full(len(numbers), -1, np.int32)
        self.weights = np.zeros(len(numbers))
        for piece, (i, weight) in pieces.items():
            self.ids[numbers[piece]], self.weights[numbers[piece]] = i, weight
        self.longest = max(map(len, pieces), default=1)
        self.bytes = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The lattices of all words: end node by word, number of first nodes, and by edge, in order of
        the node it leads to, the node's number plus the cumulative share of paths, the node before, and
        the piece id, or -1 - c for a character c that is no piece.

        Nodes are numbered by offset in the word first and longest word first within an offset, so a
        step of the forward pass handles one offset of all words.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        points = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1), side="right")
        bases = np.concatenate(([0], np.cumsum(active)))
        symbols = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        known = self.chars[symbols] == points
        rank = np.repeat(np.arange(len(words)), lengths)
        offset = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = lengths[rank] - offset

        at, node, edges = np.arange(len(points)), np.zeros(len(points), np.int64), []
        for size in range(1, self.longest + 1):
            fits = (left[at] >= size) & known[np.minimum(at + size - 1, len(points) - 1)] if len(at) else at > 0
            at, node = at[fits], node[fits]
            key = node * len(self.chars) + symbols[at + size - 1]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            at, node = at[hit], self.children[place[hit]]
            piece = self.ids[node] >= 0
            found, ids = at[piece], self.ids[node[piece]]
            edges.append((found, found * 0 + size, ids, self.weights[node[piece]]))
            if size == 1:
                alone = np.ones(len(points), bool)
                alone[found] = False
                alone = np.flatnonzero(alone)
                edges.append((alone, alone * 0 + 1, (-1 - points[alone]).astype(np.int32), np.full(len(alone), 1e-6)))
        start, size, ids, weights = (np.concatenate(x) for x in zip(*edges))
        before = bases[offset[start]] + rank[start]
        to = bases[offset[start] + size] + rank[start]
        order_to = np.argsort(to, kind="stable")
        before, to, ids, weights = before[order_to], to[order_to], ids[order_to], weights[order_to]

        sums, shares = np.zeros(bases[-1]), np.empty(len(to))
        sums[: len(words)] = 1
        bounds = np.searchsorted(to, bases)
        opens = np.flatnonzero(np.diff(to, prepend=-1))
        firsts = np.searchsorted(opens, bounds)
        for k in range(1, len(active)):
            lo, hi = bounds[k], bounds[k + 1]
            paths = weights[lo:hi] * sums[before[lo:hi]]
            total = np.add.reduceat(paths, opens[firsts[k] : firsts[k + 1]] - lo)
            sums[bases[k] : bases[k + 1]] = total
            shares[lo:hi] = paths / total[to[lo:hi] - bases[k]]
            if k % 8 == 0:  # only shares count, so the sums of a long word are kept within range
                recent = [slice(bases[j], bases[j] + active[k]) for j in range(max(0, k - self.longest), k + 1)]
                scale = np.max([sums[r] for r in recent], axis=0)
                for r in recent:
                    sums[r] /= scale
        totals = np.cumsum(shares)
        base = np.concatenate(([0.0], totals))[opens]
        within = totals - np.repeat(base, np.diff(np.append(opens, len(to))))
        within[np.append(opens, len(to))[1:] - 1] = 1.0
        ends = np.empty(len(words), np.int64)
        ends[order] = bases[lengths] + np.arange(len(words))
        return ends, len(words), to + within, before, ids


def _uniform(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that follow from key and place, by a 64-bit mixing function."""
    x = keys.astype(np.uint64) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(float) / (1 << 52) * (1 - 1e-9) + 1e-10


def _draw(
    lattice: tuple[np.ndarray, ...], codes: np.ndarray, keys: np.ndarray, places: np.ndarray, spelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """One segmentation for each word: number of pieces by word, and all ids in order."""
    ends, first_nodes, shares, back, ids = lattice
    words, node = np.arange(len(codes)), ends[codes]
    counts, drawn = np.zeros(len(codes), np.int64), []
    while True:
        live = node >= first_nodes
        node, words = node[live], words[live]
        if not len(words):
            break
        edge = np.searchsorted(shares, node + _uniform(keys[words], places[words] + counts[words]))
        drawn.append((words, ids[edge]))
        counts[words] += 1
        node = back[edge]
    stops = np.cumsum(counts)
    out = np.empty(stops[-1] if len(stops) else 0, np.int32)
    for step, (words, found) in enumerate(drawn):
        out[stops[words] - 1 - step] = found
    unknown = np.flatnonzero(out < 0)
    if len(unknown):
        points = -1 - out[unknown].astype(np.int64)
        text = np.frombuffer("".join(map(chr, points)).encode(), np.uint8)
        sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        times = np.ones(len(out), np.int64)
        times[unknown] = sizes
        owner = np.searchsorted(stops, unknown, side="right")
        counts += np.bincount(owner, sizes - 1, len(counts)).astype(np.int64)
        out = np.repeat(out, times)
        out[out < 0] = spelled[text]
    return counts, out


def encode_sampled(
    docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", output: str = "piece_ids",
    seed: int = 0, sharpness: float = 1.0,
) -> DataFrame:
    """``docs`` with the piece ids of one sampled segmentation of each whole text.

    The model's usual space is put in front of a text; the library, too, decodes the ids to the text. Null and empty texts
    have no pieces. Rows with equal key and text get equal pieces; null is a key like any other. A
    column that already has the output's name is replaced.
    """
    row_key = free_name(docs, "_row_key")
    keyed = docs.withColumn(row_key, F.xxhash64(quoted(key), F.lit(seed)))

    def prepare():
        build = PieceLattice(model, sharpness)

        def compute(texts: pa.StringArray, part: pa.RecordBatch) -> list[pa.Array]:
            starts, codes, words = cut_before_spaces(texts)
            for i in np.unique(codes[starts[:-1]]):
                words[i] = " " + words[i] if words[i] else ""
            keys = part.column(row_key).to_numpy().view(np.uint64)
            sizes = np.diff(starts)
            # A word's draws are numbered from its first byte on, of which it has at least one a piece.
            lengths = np.array([len(w.encode()) for w in words])[codes]
            before = np.cumsum(lengths) - lengths
            places = before - np.repeat(before[starts[:-1]], sizes)
            keys, counts, drawn = np.repeat(keys, sizes), np.zeros(len(codes), np.int64), []
            for low in range(0, len(words), WORDS_AT_ONCE):
                mine = np.flatnonzero((codes >= low) & (codes < low + WORDS_AT_ONCE))
                lattice = build(words[low : low + WORDS_AT_ONCE])
                counts[mine], ids = _draw(lattice, codes[mine] - low, keys[mine], places[mine], build.bytes)
                drawn.append((mine, ids))
            stops = np.concatenate(([0], np.cumsum(counts)))
            every = np.empty(stops[-1], np.int32)
            for mine, ids in drawn:
                own = counts[mine]
                every[np.repeat(stops[mine] - np.cumsum(own) + own, own) + np.arange(len(ids))] = ids
            return [pa.ListArray.from_arrays(pa.array(stops[starts].astype(np.int32)), pa.array(every))]

        return compute

    return append_columns(keyed, text, {output: T.ArrayType(T.IntegerType())}, prepare, 4 << 20).drop(row_key)


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text that piece ids stand for, exactly the one that was encoded.

    No pieces, or a null list, give an empty text. Control pieces stand for nothing. Ids outside the
    model raise an error. A column that already has the output's name is replaced.
    """
    kept = docs.select(*(quoted(c) for c in docs.columns if c.lower() != output.lower()))
    schema = T.StructType([*kept.schema.fields, T.StructField(output, T.StringType())])
    at = [c.lower() for c in kept.columns].index(ids.lower())

    def decode(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [b""] * processor.get_piece_size()
        for piece, i in normal_pieces(processor).items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for b in range(256):
            spelled[processor.piece_to_id(f"<0x{b:02X}>")] = bytes([b])
        table = pa.array(spelled, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column(at)
                flat = table.take(lists.flatten())
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                bounds = np.frombuffer(flat.buffers()[1], np.int32)[np.concatenate(([0], np.cumsum(counts)))]
                data = flat.buffers()[2] or pa.py_buffer(b"")
                joined = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(bounds), data])
                texts = pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return kept.mapInArrow(decode, schema)
