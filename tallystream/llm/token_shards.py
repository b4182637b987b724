"""Token ids of a corpus as binary shard files with constant-time access by document key.

A shard holds the ids of its documents, one after the other in key order, as little-endian numbers of 2
or 4 bytes and nothing between them, so a trainer can map the file into memory. Behind the ids follow,
for each number of a minimal perfect hash of the keys: a fingerprint of the key, the document's first
id and its count of ids; then the hash itself, and last the sizes of these parts.

Task attempts write files of their own names; only those whose task ended well are in the directory
table, so lost or repeated tasks leave no trace in what readers see.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.perfect_hash import PerfectHash, mix
from tallystream.llm.text_batches import cut_words, quoted, slices

TRAILER = np.dtype([("magic", "S8"), ("width", "<i8"), ("ids", "<i8"), ("docs", "<i8"), ("levels", "<i8")])
ENTRY = np.dtype([("print", "<u4"), ("count", "<u4"), ("start", "<u8")])
MAGIC = b"IDSHARD1"
DIRECTORY = "directory"
#: Places of the hash levels that give a fingerprint; far from those a hash is built with.
PRINT_LEVEL = 1000
#: Text bytes whose distinct words are encoded once, words in a row, and such rows encoded together.
TEXT_BYTES, JOINED, TEXTS_AT_ONCE = 16 << 20, 100, 100

#: Bytes of neighbouring documents that are read at once; a longer document is read alone.
READ_BYTES = 4 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    if path.startswith(("s3a://", "s3n://")):
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


class ShardWriter:
    """Writes one shard file: ids as they come, the index when it is closed."""

    def __init__(self, path: str, width: int) -> None:
        system, place = file_system(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self.stream, self.width = system.open_output_stream(place), width
        self.hashes: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.stream.write(ids.astype(f"<u{self.width}").tobytes())
        self.hashes.append(hashes)
        self.counts.append(counts)

    def close(self) -> int:
        """Write the index; returns the number of ids."""
        hashes, counts = np.concatenate(self.hashes), np.concatenate(self.counts)
        index = PerfectHash.build(hashes)
        entries = np.zeros(len(hashes), ENTRY)
        at = index(hashes)
        entries["print"][at] = mix(hashes, PRINT_LEVEL) & np.uint64(0xFFFFFFFF)
        entries["count"][at] = counts
        entries["start"][at] = np.cumsum(counts) - counts
        trailer = np.array([(MAGIC, self.width, counts.sum(), len(hashes), len(index.levels))], TRAILER)
        for part in (entries.tobytes(), index.packed(), index.sizes().astype("<i8").tobytes(), trailer.tobytes()):
            self.stream.write(part)
        self.stream.close()
        return int(counts.sum())


class ShardReader:
    """Reads documents of one shard file by their key's hash."""

    def __init__(self, path: str) -> None:
        system, place = file_system(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        trailer = np.frombuffer(self._read(size - TRAILER.itemsize, TRAILER.itemsize), TRAILER)[0]
        if trailer["magic"] != MAGIC:
            raise ValueError(f"{path} is no shard of token ids")
        self.width, ids, docs, levels = (int(trailer[n]) for n in ("width", "ids", "docs", "levels"))
        at = ids * self.width
        self.entries = np.frombuffer(self._read(at, docs * ENTRY.itemsize), ENTRY)
        end = size - TRAILER.itemsize - 8 * levels
        sizes = np.frombuffer(self._read(end, 8 * levels), "<i8")
        self.index = PerfectHash.unpacked(sizes, self._read(at + docs * ENTRY.itemsize, end - at - docs * ENTRY.itemsize))

    def _read(self, at: int, size: int) -> bytes:
        return self.file.read_at(size, at)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index entry of each key; a key that the shard does not hold raises KeyError.

        An absent key passes for a present one with a chance of 1 in 4 billion.
        """
        at = self.index(hashes)
        entries = self.entries[at]
        if (at < 0).any() or (entries["print"] != (mix(hashes, PRINT_LEVEL) & np.uint64(0xFFFFFFFF))).any():
            raise KeyError("a key is not in this shard")
        return entries

    def documents(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of the documents with these index entries; neighbours in the file are read together."""
        starts = entries["start"].astype(np.int64)
        stops = starts + entries["count"]
        low = 0
        while low < len(entries):
            high = low + 1
            while high < len(entries) and starts[high] == stops[high - 1] and (stops[high] - starts[low]) * self.width <= READ_BYTES:
                high += 1
            data = self._read(int(starts[low]) * self.width, int(stops[high - 1] - starts[low]) * self.width)
            yield from np.split(np.frombuffer(data, f"<u{self.width}"), stops[low : high - 1] - starts[low])
            low = high


class WordEncoder:
    """Encodes words of a byte-level BPE tokenizer, many as one text.

    Words that start with a space and have none elsewhere are encoded alike alone and in a row. Where
    one ends follows from the number of bytes that each token stands for.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self.tokenizer.get_vocab_size()
        self.bytes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)  # in the tokenizer's alphabet a byte is a character
        for i, added in self.tokenizer.get_added_tokens_decoder().items():
            self.bytes[i] = len(added.content.encode())

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids by word, and all ids in order."""
        alone = [w[:1] != " " or w[1:2].isspace() or w[-1:].isspace() for w in words]
        texts, sizes = [], []
        start = 0
        while start < len(words):
            stop = start + 1
            while not alone[start] and stop < min(len(words), start + JOINED) and not alone[stop]:
                stop += 1
            texts.append("".join(words[start:stop]))
            sizes.append(stop - start)
            start = stop
        parts = []
        for low in range(0, len(texts), TEXTS_AT_ONCE):
            found = self.tokenizer.encode_batch_fast(texts[low : low + TEXTS_AT_ONCE], add_special_tokens=False)
            parts += [np.array(e.ids, np.uint32) for e in found]
        ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))
        stops = np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right")
        return np.diff(stops, prepend=0), ids


def _encoded(encode: WordEncoder, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids by text and all ids in order, the end id after each text. Equal words are encoded once."""
    starts, codes, words = cut_words(texts)
    sizes, flat = encode(words)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    ends = np.concatenate(([0], np.cumsum(sizes[codes])))[starts]
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))
    ids = lists.take(pa.array(codes)).flatten().to_numpy()
    return np.diff(ends) + 1, np.insert(ids, ends[1:], end_id)


def _numbered(hashes: np.ndarray, last: tuple[int, int] | None) -> np.ndarray:
    """How many equal keys stand right before each key of a sorted run that goes on from ``last``."""
    opens = np.ones(len(hashes), bool)
    opens[1:] = hashes[1:] != hashes[:-1]
    at = np.arange(len(hashes))
    nth = at - np.maximum.accumulate(np.where(opens, at, 0))
    if last and len(hashes) and hashes[0] == last[0]:
        nth[: np.argmax(np.append(opens[1:], True)) + 1] += last[1] + 1
    return nth


def write_shards(
    docs: DataFrame, tokenizer_json: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2
) -> None:
    """Encode every whole text and write the shards and their directory into ``folder``, which must be new.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file for the tokenizers library.
    The end id follows each document; null and empty texts have only that. Null keys come first. Rows
    with equal keys all stay, told apart by a running number. An empty table gives an empty directory.
    """
    ordered = (
        docs.select(quoted(key).alias("key"), F.xxhash64(quoted(key)).alias("hash"), quoted(text).alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key", "hash", "text")
    )
    schema = ordered.select("key", F.lit(0).alias("nth"), F.lit("").alias("file"), F.lit(0).alias("shard"),
                            F.lit(0).cast("long").alias("shard_ids")).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, writer, name, last, keys, nths = WordEncoder(tokenizer_json), None, "", None, [], []
        width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, 2, TEXT_BYTES):
                if writer is None:
                    name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
                    writer = ShardWriter(f"{folder}/{name}", width)
                hashes = part.column(1).to_numpy()
                nth = _numbered(hashes, last)
                last = int(hashes[-1]), int(nth[-1])
                counts, ids = _encoded(encode, pc.fill_null(part.column(2).cast(pa.string()), ""), end_id)
                writer.add(mix(hashes.view(np.uint64), 0) + nth.astype(np.uint64), counts, ids)
                # A copy, as a view of the column would keep the batch with all its texts in memory.
                keys.append(part.column(0).take(pa.array(np.arange(part.num_rows))))
                nths.append(nth)
        total = writer.close() if writer else 0
        for own, nth in zip(keys, nths):
            n = len(own)
            yield pa.RecordBatch.from_arrays(
                [own, pa.array(nth.astype(np.int32)), pa.array([name] * n), pa.array(np.full(n, shard, np.int32)),
                 pa.array(np.full(n, total))], names=schema.names)

    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/{DIRECTORY}")


def read_documents(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Every document of the shards, looked up by key: key, start, n_tokens, ids_crc32, and ids if asked for.

    ``start`` counts the ids of all documents before it, over all shards in key order. ``ids_crc32`` is
    taken over the ids as little-endian unsigned 32-bit numbers.
    """
    directory = spark.read.parquet(f"{folder}/{DIRECTORY}")
    # One row a shard: few enough for one task to add up.
    shards = directory.groupBy("file").agg(F.first("shard").alias("shard"), F.first("shard_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    wanted = directory.select("key", F.xxhash64("key").alias("hash"), "nth", "file").join(bases, "file")
    wanted = wanted.select("key", "hash", "nth", "file", "base")
    schema = wanted.select("key").schema
    for name in ("start", "n_tokens", "ids_crc32"):
        schema = schema.add(name, T.LongType())
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            files = batch.column(3).dictionary_encode()
            codes = files.indices.to_numpy()
            for code, file in enumerate(files.dictionary.to_pylist()):
                part = batch.filter(pa.array(codes == code))
                if file != name:
                    name, reader = file, ShardReader(f"{folder}/{file}")
                hashes = mix(part.column(1).to_numpy().view(np.uint64), 0) + part.column(2).to_numpy().astype(np.uint64)
                entries = reader.find(hashes)
                checks, lists = [], []
                for ids in reader.documents(entries):
                    checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    if with_ids:
                        lists.append(ids.astype(np.int32))
                starts = entries["start"].astype(np.int64) + part.column(4).to_numpy()
                columns = [part.column(0), pa.array(starts), pa.array(entries["count"].astype(np.int64)),
                           pa.array(checks, pa.int64())]
                columns += [pa.array(lists, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return wanted.mapInArrow(look_up, schema)
