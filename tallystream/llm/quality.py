"""Text quality from how well two trained dictionaries compress a text.

One Zstandard dictionary is trained on texts labelled good, one on texts labelled bad. A text is cut
into blocks, each compressed with both. The difference of the summed sizes over the text's length,
and how small the text gets at all, which gives away repetition, go through a logistic curve fitted on
labelled texts that trained no dictionary. That is the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallystream.llm.samples import balanced_sample
from tallystream.llm.text_batches import append_columns

#: Blocks start afresh, so that a long text is judged by the dictionaries and not by its own repeats.
BLOCK_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the logistic curve: a slope for each measure, and the intercept."""

    good: bytes
    bad: bytes
    slopes: tuple[float, ...]
    intercept: float


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary; from a handful of texts, which cannot train one, the texts themselves."""
    blocks = [b for text in texts for b in _blocks(text)]
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, **options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **options)


class _Measures:
    """Bytes per byte of text that the good dictionary saves over the bad one, and the text's size under
    it as a logarithm; (0, 0) for an empty text."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.good, self.bad = _compressor(good), _compressor(bad)

    def __call__(self, text: str) -> tuple[float, float]:
        blocks = _blocks(text)
        length = max(1, sum(map(len, blocks)))
        good = sum(len(self.good.compress(b)) for b in blocks)
        bad = sum(len(self.bad.compress(b)) for b in blocks)
        return (bad - good) / length, np.log(max(good, 1) / length)


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and intercept by Newton steps on the penalised log likelihood."""
    scale = np.where(values.std(0) > 0, values.std(0), 1.0)
    x = np.column_stack([values / scale, np.ones(len(values))])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-2] * values.shape[1] + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ w
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient), -5, 5)
    return w[:-1] / scale, float(w[-1])


def fit_quality(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_label: int = 2000, dictionary_bytes: int = 112 << 10,
) -> QualityModel:
    """Train on about ``per_label`` texts of label 1 and as many of label 0, the bound of the sample.

    Two thirds train the dictionaries, the rest the curve, whose intercept is then moved to the share
    of label 1 among all labelled rows. Null texts and labels are left out. With no text of one label,
    the score is a constant: the smoothed share of label 1.
    """
    usable = labelled.select(key, text, label).where(f"`{text}` IS NOT NULL AND `{label}` IN (0, 1)")
    totals = dict(usable.groupBy(label).count().collect())
    rows = balanced_sample(usable, key, label, per_label, totals).collect()
    rows.sort(key=lambda r: (str(r[0]), r[1]))
    texts = {k: [r[1] for r in rows if r[2] == k] for k in (0, 1)}
    prior = np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"", (0.0, 0.0), float(prior))
    train = {k: [t for i, t in enumerate(v) if i % 3] or v for k, v in texts.items()}
    test = {k: v[::3] for k, v in texts.items()}
    good, bad = _dictionary(train[1], dictionary_bytes), _dictionary(train[0], dictionary_bytes)
    measures = _Measures(good, bad)
    values = np.array([measures(t) for k in (0, 1) for t in test[k]])
    slopes, intercept = _logistic(values, np.repeat([0.0, 1.0], [len(test[0]), len(test[1])]))
    return QualityModel(good, bad, tuple(slopes), float(intercept + prior - np.log(len(test[1]) / len(test[0]))))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the chance that a text is of label 1, from 0 to 1.

    Null and empty texts measure 0 and get the curve's value there.
    Repeated rows score alike. A column that already has the output's name is replaced.
    """

    def prepare():
        measures = _Measures(model.good, model.bad)

        def compute(texts: pa.StringArray, _: pa.RecordBatch) -> list[pa.Array]:
            values = np.array([measures(t.as_py()) for t in texts]).reshape(-1, 2) @ np.array(model.slopes)
            return [pa.array(1 / (1 + np.exp(-np.clip(values + model.intercept, -50, 50))))]

        return compute

    return append_columns(docs, text, {output: T.DoubleType()}, prepare)
