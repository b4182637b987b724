"""Sample documents so that their tokens meet target shares of several attributes at once.

Iterative proportional fitting rakes the token counts of the attribute combinations: each attribute in
turn scales its classes to their targets, again and again, until all hold together. The scales of a
document's classes then give the chance that it is sampled, 1 at most. Classes too scarce for their
targets are kept whole, and do not limit the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import prod
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.text_batches import quoted, unit_hash

#: Turns of all attributes at most; fitting ends once every class is as near to its goal as ``EXACT``.
ROUNDS = 200
EXACT = 1e-6
#: How near the classes must come to their goals for a size of the mixture to be taken.
CLOSE = 1e-3
MOST_WEIGHT = 1e30
#: Sizes tried.
SIZES = 11
#: Part of all tokens that a mixture keeps at least, whatever its scarcest classes are.
LEAST_KEPT = 0.5
#: Combinations of classes up to which every task gets the whole table of chances.
MOST_SENT = 100_000
#: Class of null and of every value that has no target.
OTHER = ""

#: Forms of a text by its most characters; anything longer is a long read.
FORMS = {"note": 1000, "article": 4000}


def form_of(text: Column) -> Column:
    """The form of a text by its length, for corpora without topic labels: note, article or long read."""
    form = F.lit("long read")
    for name, most in reversed(FORMS.items()):
        form = F.when(F.length(text) <= most, name).otherwise(form)
    return form


def word_count(text: Column) -> Column:
    """Words between single spaces; 0 for null and empty texts."""
    words = F.length(text) - F.length(F.translate(text, " ", "")) + 1
    return F.when(F.length(text) > 0, words).otherwise(0).cast("long")


def fill(weights: np.ndarray, tokens: np.ndarray, own: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """``weights`` scaled class by class, so that the tokens meet each class's goal with chances of 1 at most.

    ``own`` has each weight's class. A weight above 1 stands for a chance of 1. What such weights cannot
    give, the others of their class make up for.
    """
    scale = goals / np.bincount(own, tokens * weights, len(goals))
    while True:
        scaled = weights * scale[own]
        free = scaled < 1
        rest = np.bincount(own, tokens * weights * free, len(goals))
        wanted = goals - np.bincount(own, tokens * ~free, len(goals))
        better = np.divide(wanted, rest, out=scale.copy(), where=rest > 0)
        if (better <= scale * (1 + 1e-12)).all():
            return scaled
        scale = np.maximum(scale, better)


def largest_size(held: np.ndarray, shares: np.ndarray, least: float) -> float:
    """Tokens of the mixture that the scarcest class allows whose limit leaves the part ``least`` of all."""
    for level in np.unique(held / shares):
        size = np.minimum(held, level * shares).sum()
        if size >= least * held.sum():
            return float(size)
    return float(held.sum())


def rake(tokens: np.ndarray, owns: list[np.ndarray], shares: list[np.ndarray], least: float = LEAST_KEPT,
         rounds: int = ROUNDS) -> np.ndarray:
    """The chance of each cell, a combination of classes with its ``tokens``.

    ``owns`` has each cell's class for every attribute, and ``shares`` the classes' wanted shares. If the
    cells cannot meet the shares in a mixture as large as the classes allow, smaller ones are tried, down
    to the part ``least`` of all tokens.
    """
    held = [np.bincount(own, tokens, len(share)) for own, share in zip(owns, shares)]
    most = min(largest_size(h, share, least) for h, share in zip(held, shares))
    for size in np.linspace(most, min(most, least * tokens.sum()), SIZES):
        # A class that cannot fill its share gives all it has, and the others share the rest.
        parts = [np.minimum(fill(share / h, h, np.zeros(len(h), int), np.array([size])), 1)
                 for h, share in zip(held, shares)]
        weights = np.ones(len(tokens))
        for _ in range(rounds):
            for own, h, part in zip(owns, held, parts):
                # Weights of shares that no sample has would grow without end.
                weights = np.clip(fill(weights, tokens, own, h * part), 1 / MOST_WEIGHT, MOST_WEIGHT)
            chances = np.minimum(weights, 1)
            off = max(np.abs(np.bincount(own, tokens * chances, len(h)) / (h * part) - 1).max()
                      for own, h, part in zip(owns, held, parts))
            if off < EXACT:
                break
        if off < CLOSE:
            break
    whole = np.any([part[own] > 1 - 1e-9 for own, part in zip(owns, parts)], axis=0)
    return np.where(whole, 1.0, chances)


def _chances(cells: pa.Table, targets: list[Mapping[str, float]], least: float, rounds: int) -> pa.Table:
    """The class columns of ``cells`` and each cell's chance."""
    tokens, owns, shares = cells.column("tokens").to_numpy(), [], []
    for column, target in zip(cells.columns, targets):
        found, own = np.unique(np.array(column.to_pylist(), object), return_inverse=True)
        goals = {str(label): float(share) for label, share in target.items()}
        wanted = np.array([goals.get(label, 0.0) for label in found])
        # Classes without a target keep their share of the tokens, and the others share the rest.
        present = np.bincount(own, tokens, len(found)) / tokens.sum() if len(found) else wanted
        free = present[wanted == 0].sum()
        shares.append(np.where(wanted > 0, wanted / (wanted.sum() or 1) * (1 - free), present))
        owns.append(own)
    chances = rake(tokens, owns, shares, least, rounds) if len(tokens) else tokens
    return cells.drop_columns("tokens").append_column("_chance", pa.array(chances, pa.float64()))


def sample_mixture(
    docs: DataFrame, attributes: Mapping[str, Column], targets: Mapping[str, Mapping[str, float]],
    tokens: Column, key: str = "doc_id", rounds: int = ROUNDS, seed: int = 0, chance: str = "chance",
    least: float = LEAST_KEPT,
) -> DataFrame:
    """The sampled rows of ``docs``, with the chance that each had.

    ``targets`` gives each attribute's wanted share of tokens by class; shares are divided by their sum.
    Null and values without a target together keep the share of tokens that they have, and a target of 0
    leaves a class out.
    No row is repeated, so the scarcest class limits a mixture that has the exact shares. If that would
    leave less than the part ``least`` of the tokens, the class is kept whole, below its share, and the
    next scarcest sets the size; the others keep their shares of the rest. The tokens of each combination
    of classes are counted at once, when this is called. Classes that the documents lack are left out of
    the targets. Rows without tokens carry no weight and are never sampled. A row is drawn by a hash of its
    key: rows with equal keys stay or go together, and null is a key like any other. A column that already
    has the output's name is replaced.
    """
    names = list(targets)
    classes = [f"_class{k}" for k in range(len(names))]

    def labelled(name: str) -> Column:
        value = attributes[name].cast("string")
        return F.when(value.isin([*map(str, targets[name])]), value).otherwise(F.lit(OTHER))

    kept = docs.select(*(quoted(c) for c in docs.columns if c.lower() != chance.lower()))
    marked = kept.select(F.struct("*").alias("_row"), tokens.alias("tokens"),
                         *(labelled(n).alias(c) for n, c in zip(names, classes)))
    usable = marked.where(F.col("tokens") > 0)
    dropped = [F.col(c).isin([str(label) for label, share in targets[n].items() if not share > 0])
               for n, c in zip(names, classes)]
    cells = usable.where(~reduce(or_, dropped)).groupBy(classes).agg(F.sum("tokens").cast("double").alias("tokens"))
    chances = docs.sparkSession.createDataFrame(_chances(cells.toArrow(), [targets[n] for n in names], least, rounds))
    chances = chances.toDF(*classes, chance)
    # There is at most one chance for each combination of classes, whatever the number of rows.
    if prod(len(t) + 1 for t in targets.values()) <= MOST_SENT:
        chances = F.broadcast(chances)
    drawn = usable.join(chances, classes)
    drawn = drawn.where(unit_hash(F.col("_row")[key], F.lit(seed), F.lit("mixture")) < F.col(chance))
    return drawn.select("_row.*", chance)
