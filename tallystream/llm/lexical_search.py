"""Ranked search of whole texts for the words of many queries.

One pass over the texts keeps, of each document, its length and how often it holds each word that some query
asks for. Documents are then searched in blocks, each with its own inverted lists, a query's rarest word first.
A document gets an accumulator when it first meets a word. Once the words still to come cannot lift a new
document over the k-th best score so far, no more accumulators are made, and those that exist are brought to
their exact scores.

All scores are whole numbers. A word found in df of N documents weighs floor(1000 ln((2N + 2) / (2 df + 1))).
With tf occurrences in a document of n words, where L is the length of all documents, it adds
weight * (10^9 tf div (1000 tf + 12 m)), with m = 75 + (25 n N) div L.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tallystream.llm.text_batches import quoted, slices
from tallystream.session import new_run_dir

#: Text bytes whose words are looked up at once, and text bytes of the queries that are answered together.
SLICE_BYTES, QUERY_BYTES = 8 << 20, 4 << 20

#: Letters, digits and everything beyond ASCII make words; only A to Z are lower-cased. Bytes keep their places.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in order."""
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class QueryBlock:
    """Queries answered together: their words, numbered, and each query's words with their repeats."""
    ids: list
    words: list[bytes]
    queries: list[dict[int, int]]


def query_blocks(queries: DataFrame, item: str, text: str) -> Iterator[QueryBlock]:
    """Cut the queries into blocks of bounded size, which the driver holds one at a time."""
    ids, counted, size = [], [], 0

    def block() -> QueryBlock:
        numbers = {w: i for i, w in enumerate(sorted({w for words in counted for w in words}))}
        return QueryBlock(ids, list(numbers), [{numbers[w]: n for w, n in words.items()} for words in counted])

    for number, query in queries.select(quoted(item), quoted(text)).toLocalIterator():
        if ids and size + len(query or "") > QUERY_BYTES:
            yield block()
            ids, counted, size = [], [], 0
        ids.append(number)
        counted.append(Counter(words_of(query)))
        size += len(query or "")
    if ids:
        yield block()


def _found_words(texts: pa.StringArray, wanted: pa.Array) -> list[pa.Array]:
    """Per text: its number of words, which of the wanted words it holds, and how often."""
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(WORD_BYTES))
    parts = pc.split_pattern(pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, offsets, plain], offset=texts.offset), b" ")
    text_of, flat = np.repeat(np.arange(len(texts)), pc.list_value_length(parts)), parts.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    lengths = np.bincount(text_of[full], minlength=len(texts))
    numbers = pc.fill_null(pc.index_in(flat, wanted), -1).to_numpy()
    held = numbers >= 0
    pairs, times = np.unique(text_of[held] * len(wanted) + numbers[held], return_counts=True)
    text_of, numbers = np.divmod(pairs, max(1, len(wanted)))
    ends = pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (numbers, times)]
    return [pa.array(lengths), *lists]


def word_lists(docs: DataFrame, words: list[bytes], key: str, text: str) -> DataFrame:
    """Per document: key, its number of words ``n``, and the ``words`` it holds by number, with their ``times``."""
    rows = docs.select(quoted(key).alias("key"), quoted(text).alias("text"))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([rows.schema["key"], T.StructField("n", T.LongType()), T.StructField("words", numbers), T.StructField("times", numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(words, pa.binary())
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                texts = pc.fill_null(part.column(1).cast(pa.string()), "")
                yield pa.RecordBatch.from_arrays([part.column(0), *_found_words(texts, wanted)], names=schema.names)

    return rows.mapInArrow(run, schema)


class Postings:
    """Inverted lists of one block of documents, with what each entry adds to a score."""

    def __init__(self, lengths: np.ndarray, words: pa.ListArray, times: pa.ListArray, weights: np.ndarray, total: Row) -> None:
        docs = np.repeat(np.arange(len(lengths)), pc.list_value_length(words))
        numbers, tf = words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        m = 75 + 25 * lengths * total.documents // max(1, total.length)
        gains = weights[numbers] * (1_000_000_000 * tf // (1000 * tf + 12 * m[docs]))
        order = np.argsort(numbers, kind="stable")
        self.size, self.docs, self.gains = len(lengths), docs[order], gains[order]
        self.starts = np.searchsorted(numbers[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, numbers, gains)

    def scores(self, query: dict[int, int], weights: np.ndarray, k: int, least: int) -> np.ndarray:
        """Scores of all documents that may be among the k best and reach ``least``; others may be too low."""
        order = sorted(query, key=lambda w: (-weights[w], w))
        bounds = np.array([self.most[w] * query[w] for w in order], np.int64)
        to_come = np.concatenate((np.cumsum(bounds[::-1])[::-1], [0]))
        scores, open_ = np.zeros(self.size, np.int64), True
        for i, word in enumerate(order):
            # Before that, neither the k-th best partial score nor ``least`` can exceed all that is to come.
            if open_ and max(to_come[0] - to_come[i], least) > to_come[i]:
                kth = np.partition(scores, -k)[-k] if self.size >= k else 0
                open_ = to_come[i] >= max(kth, least)
            part = slice(self.starts[word], self.starts[word + 1])
            docs, gains = self.docs[part], self.gains[part] * query[word]
            if not open_:
                kept = scores[docs] > 0
                docs, gains = docs[kept], gains[kept]
            scores[docs] += gains
        return scores


def _search_block(lists: DataFrame, block: QueryBlock, k: int, id_type: T.DataType) -> DataFrame:
    """The k best documents of each query of a block."""
    total = lists.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    weights = np.zeros(len(block.words), np.int64)
    # At most one row for each word of the block.
    for word, df in lists.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1)))
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", id_type), lists.schema["key"],
                           T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(block.queries), np.int64)
        ids = pa.array(block.ids, to_arrow_type(id_type))
        for batch in batches:
            postings = Postings(batch.column(1).to_numpy(), batch.column(2), batch.column(3), weights, total)
            place = np.empty(len(batch), np.int64)
            place[pc.array_sort_indices(batch.column(0), null_placement="at_start")] = np.arange(len(batch))
            found = [(np.zeros(0, np.int64),) * 3]
            for number, query in enumerate(block.queries):
                scores = postings.scores(query, weights, k, least[number])
                docs = np.flatnonzero(scores >= least[number])
                docs = docs[np.lexsort((place[docs], -scores[docs]))[:k]]
                if len(docs) == k:
                    least[number] = scores[docs[-1]]
                found.append((np.full(len(docs), number), docs, scores[docs]))
            queries, docs, scores = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.astype(np.int32)), ids.take(pa.array(queries)), batch.column(0).take(pa.array(docs)), pa.array(scores)],
                names=schema.names)

    found = lists.mapInArrow(run, schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item", "rank", "key", "score")


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", query: str = "text") -> DataFrame:
    """The k best documents of each query: item, rank from 1, key and score, equal scores by key.

    Only scores above 0 count, so a query may have fewer documents, and one without words has none. Null and
    empty texts are no documents. Each row is a document or query of its own, also where keys repeat or are
    null; null keys come first among equal scores.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "lexical-search")
    id_type = queries.select(quoted(item)).schema[0].dataType
    schema = T.StructType([T.StructField("item", id_type), T.StructField("rank", T.IntegerType()),
                           T.StructField("key", docs.select(quoted(key)).schema[0].dataType), T.StructField("score", T.LongType())])
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for number, block in enumerate(query_blocks(queries, item, query)):
        word_lists(docs, block.words, key, text).write.parquet(f"{folder}/lists-{number}")
        lists = spark.read.parquet(f"{folder}/lists-{number}")
        _search_block(lists, block, k, id_type).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(schema).parquet(f"{folder}/found")
