"""Run numpy and Arrow code over the whole texts of a DataFrame, a bounded slice at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once. One text longer than this makes a slice of its own.
SLICE_BYTES = 24 << 20

#: A text whose spaces touch other white space, so that words cannot be cut at single spaces.
_WHITE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
_UNEVEN_SPACES = f"^ | {_WHITE}|{_WHITE} | $"


def quoted(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(rows: DataFrame, name: str) -> str:
    """A name for one more column: ``name``, with as many underscores behind it as no column has."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def release_memory() -> None:
    """Give what a task has freed back to the system: Python workers live on, and other tasks need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, text: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take at most ``most_bytes``, or are a single text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def append_columns(
    docs: DataFrame,
    text: str,
    outputs: Mapping[str, T.DataType],
    prepare: Callable[[], Callable[[pa.StringArray, pa.RecordBatch], list[pa.Array]]],
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from whole texts.

    ``prepare`` runs once per task and returns the function that turns the texts of a slice (nulls
    as empty texts) and the slice itself into one Arrow array per output. An input column whose name
    equals an output's, in any case, is replaced; the text column itself may not be one of them.
    """
    taken = {name.lower() for name in outputs}
    if text.lower() in taken:
        raise ValueError(f"the text column {text!r} has the name of an output")
    kept = docs.select(*(quoted(c) for c in docs.columns if c.lower() not in taken))
    at = [c.lower() for c in kept.columns].index(text.lower())
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, t) for n, t in outputs.items())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, at, most_bytes):
                texts = pc.fill_null(part.column(at).cast(pa.string()), "")
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(texts, part)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return kept.mapInArrow(run, schema)


def cut_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut texts before every single space that stands between two other characters.

    Returns where each text's words start (one entry more than texts), the word codes in order and
    the distinct words. Every word but a text's first begins with its space, so the words of a text
    joined give the text back. A text with uneven spaces (at its ends or next to other white space)
    is one word.
    """
    uneven = pc.match_substring_regex(texts, _UNEVEN_SPACES).to_numpy(zero_copy_only=False)
    even = pc.if_else(pa.array(~uneven), texts, "")
    parts = pc.split_pattern(even, " ")
    starts = parts.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_pylist()
    # The first word of a text has no space before it: give it a code of its own.
    distinct = [f" {w}" for w in words]
    heads = pc.if_else(pa.array(uneven), texts, coded.dictionary.take(pa.array(codes[starts[:-1]])))
    heads = heads.dictionary_encode()
    codes[starts[:-1]] = heads.indices.to_numpy() + len(distinct)
    return starts, codes, distinct + heads.dictionary.to_pylist()


def cut_before_spaces(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut texts before every run of spaces, as fits tokenizers that have no token with a space behind another character.

    Returns the same as ``cut_words``: where each text's words start, the word codes, and the distinct words, among
    which the first ones of texts have codes of their own. Only a text's first word may have no space in front.
    """
    count, (_, offsets, data) = len(texts), texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + count + 1].astype(np.int64)
    first, bounds = bounds[0], bounds - bounds[0]
    space = np.frombuffer(data or b"", np.uint8)[first : first + bounds[-1]] == ord(" ")
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[bounds[bounds < len(space)]] = False
    inner = np.flatnonzero(opens)
    starts = np.arange(count + 1) + np.searchsorted(inner, bounds)
    is_head = np.zeros(count + len(inner), bool)
    is_head[starts[:-1]] = True
    cuts = np.empty(len(is_head) + 1, np.int64)
    cuts[:-1][is_head], cuts[:-1][~is_head], cuts[-1] = bounds[:-1], inner, bounds[-1]
    words = pa.StringArray.from_buffers(len(is_head), pa.py_buffer((cuts + first).astype(np.int32)), data or pa.py_buffer(b""))
    others, heads = (words.filter(pa.array(part)).dictionary_encode() for part in (~is_head, is_head))
    codes = np.empty(len(is_head), np.int64)
    codes[~is_head], codes[is_head] = others.indices.to_numpy(), heads.indices.to_numpy() + len(others.dictionary)
    return starts, codes, others.dictionary.to_pylist() + heads.dictionary.to_pylist()


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words, by differences of one prefix sum."""
    ends = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return ends[starts[1:]] - ends[starts[:-1]]
