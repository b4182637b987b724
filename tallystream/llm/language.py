"""Language of every stretch of a text.

A word is scored per language by its letter trigrams. The scripts of its letters first rule out the
languages not written in them. A Viterbi pass over the words, in which changing the language costs a
penalty, labels spans, so that one odd word does not break a sentence but a quoted passage stands out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.samples import balanced_sample
from tallystream.llm.text_batches import append_columns

UNDETERMINED = "und"
BUCKETS = 1 << 16

#: First code point of each range of letters and the script it belongs to; 0 is no script of its own.
SCRIPT_STARTS = {
    0x0000: 0, 0x0041: 1, 0x005B: 0, 0x0061: 1, 0x007B: 0, 0x00C0: 1, 0x02B0: 0, 0x0370: 2, 0x0400: 3,
    0x0530: 4, 0x0590: 5, 0x0600: 6, 0x0700: 0, 0x0900: 7, 0x0980: 8, 0x0A00: 9, 0x0B80: 10, 0x0C00: 11,
    0x0E00: 12, 0x0E80: 0, 0x10A0: 13, 0x1100: 14, 0x1200: 15, 0x13A0: 0, 0x1E00: 1, 0x1F00: 2, 0x2000: 0,
    0x3040: 16, 0x3100: 0, 0x3400: 17, 0xA000: 0, 0xAC00: 14, 0xD7B0: 0, 0xF900: 17, 0xFB00: 0, 0x20000: 17,
    0x32000: 0,
}
_STARTS = np.array(list(SCRIPT_STARTS))
_BITS = np.array([1 << s >> 1 << 1 for s in SCRIPT_STARTS.values()], np.int64) & ~1


@dataclass(frozen=True)
class LanguageModel:
    """Per language: trigram log probabilities less their mean over languages, and script bits."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def _letters(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each with a space on both sides, and where each word starts."""
    spaced = " " + "  ".join(words.to_pylist()) + " "
    points = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False) + 2)))
    return points, starts.astype(np.int64)


def _trigrams(points: np.ndarray) -> np.ndarray:
    """A bucket for every position's three characters."""
    mixed = points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[2:] * 0xC2B2AE3D
    return (mixed ^ (mixed >> 17)) % BUCKETS


def _words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Where each text's words start, the word codes, and the distinct words in lower case."""
    parts = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = parts.flatten().dictionary_encode()
    starts = parts.offsets.to_numpy().astype(np.int64)
    return starts - starts[0], coded.indices.to_numpy(), coded.dictionary


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_label: int = 1500
) -> LanguageModel:
    """Count trigrams and scripts in about ``per_label`` texts of each language, the bound of the sample.

    Null texts and labels are left out. Without any labelled text the model knows no language.
    """
    usable = labelled.select(key, text, label).where(f"`{text}` IS NOT NULL AND `{label}` IS NOT NULL")
    sample = balanced_sample(usable, key, label, per_label).select(label, text)

    def count(batches):
        for batch in batches:
            for value in pc.unique(batch.column(0)):
                starts, codes, words = _words(batch.column(1).filter(pc.equal(batch.column(0), value)))
                if not len(codes):
                    continue
                points, _ = _letters(words.take(pa.array(codes)))
                found = np.bincount(_trigrams(points), minlength=BUCKETS)
                bits = np.bincount(np.searchsorted(_STARTS, points, side="right") - 1, minlength=len(_STARTS))
                every = np.concatenate([found, bits])
                places = np.flatnonzero(every)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([value.as_py()] * len(places)), "place": places, "n": every[places]})

    counts = (
        sample.mapInArrow(count, "lang string, place long, n long")
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((BUCKETS + len(_STARTS), len(languages)))
    table[counts["place"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.int64))
    grams, ranges = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(grams / grams.sum(0))
    in_script = np.zeros((64, len(languages)))
    np.add.at(in_script, np.array(list(SCRIPT_STARTS.values())), ranges)
    used = in_script[1:] >= 0.01 * np.maximum(1, in_script[1:].sum(0))
    scripts = (used * (1 << np.arange(1, 64, dtype=np.int64))[:, None]).sum(0)
    return LanguageModel(languages, (scores - scores.mean(1, keepdims=True)).astype(np.float32), scripts)


def _word_scores(words: pa.StringArray, model: LanguageModel, foreign: float) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct word's score per language and its number of letters."""
    points, starts = _letters(words)
    grams = np.concatenate((model.scores[_trigrams(points)], np.zeros((2, len(model.languages)), np.float32)))
    bits = _BITS[np.searchsorted(_STARTS, points, side="right") - 1]
    letters = np.add.reduceat((bits != 0).astype(np.int32), starts[:-1])
    scripts = np.bitwise_or.reduceat(bits, starts[:-1])
    # The last two trigrams of a word reach into the next one.
    ends = starts[1:] - 1
    grams[ends], grams[ends - 1] = 0, 0
    scores = np.add.reduceat(grams, starts[:-1], axis=0)
    fits = (scripts[:, None] & ~model.scripts[None, :]) == 0
    ruled_out = ~fits & fits.any(1, keepdims=True)
    scores[ruled_out] -= foreign
    scores[letters == 0] = 0
    return scores, letters


def _viterbi(scores: np.ndarray, codes: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word; the texts advance together, one word a step."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, active = starts[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.empty((len(codes), scores.shape[1]), np.int8 if scores.shape[1] < 128 else np.int16)
    own = np.arange(scores.shape[1], dtype=came.dtype)
    for step, n in enumerate(active):
        at = first[:n] + step
        top = best[:n].argmax(1)
        moved = np.take_along_axis(best[:n], top[:, None], 1) - penalty
        change = best[:n] < moved
        came[at] = np.where(change, top[:, None], own)
        best[:n] = np.maximum(best[:n], moved) - moved + scores[codes[at]]
    labels, now = np.empty(len(codes), came.dtype), best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


def label_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0, foreign: float = 20.0,
    language: str = "lang_pred", score: str = "score", spans: str = "lang_spans",
) -> DataFrame:
    """``docs`` with the language that most letters are in, their share, and the labelled spans.

    A span names its language, its first word (from 0) and its number of words. A null text, or one
    without a letter, is ``und`` with score 0 and no spans; so is every text if the model knows no
    language. Of languages with equally many letters the first by name wins. Columns that already have
    the outputs' names are replaced.
    """
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("words", T.IntegerType())])
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def compute(texts: pa.StringArray, _: pa.RecordBatch) -> list[pa.Array]:
        n, width = len(texts), len(model.languages)
        starts, codes, words = _words(texts)
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (width > 0)
        share, top = np.zeros(n), np.full(n, width)
        run_starts = np.zeros(n + 1, np.int64)
        if width and len(codes):
            scores, letters = _word_scores(words, model, foreign)
            labels = _viterbi(scores, codes, starts, penalty).astype(np.int64)
            owner = np.repeat(np.arange(n), np.diff(starts))
            weights = np.bincount(owner * width + labels, letters[codes] + 1e-6, n * width).reshape(n, width)
            top = np.where(lettered, weights.argmax(1), width)
            share = np.where(lettered, weights.max(1) / np.maximum(weights.sum(1), 1e-9), 0.0)
            opens = np.ones(len(codes), bool)
            opens[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            runs = np.flatnonzero(opens)
            ends = np.append(runs[1:], len(codes))
            kept = lettered[owner[runs]]
            runs, ends = runs[kept], ends[kept]
            run_starts = np.searchsorted(owner[runs], np.arange(n + 1))
            fields = [names.take(pa.array(labels[runs])), pa.array((runs - starts[owner[runs]]).astype(np.int32)),
                      pa.array((ends - runs).astype(np.int32))]
        else:
            fields = [pa.array([], pa.string()), pa.array([], pa.int32()), pa.array([], pa.int32())]
        found = pa.StructArray.from_arrays(fields, ["lang", "start", "words"])
        return [names.take(pa.array(top)), pa.array(share),
                pa.ListArray.from_arrays(pa.array(run_starts.astype(np.int32)), found)]

    outputs = {language: T.StringType(), score: T.DoubleType(), spans: T.ArrayType(span)}
    return append_columns(docs, text, outputs, lambda: compute, (24 << 20) * 4 // max(4, len(model.languages)))
