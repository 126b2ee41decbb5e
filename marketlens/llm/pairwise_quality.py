"""A quality score learned from pairs of documents (Bradley and Terry, 1952).

The model gives each document a worth, linear in a few measures of its text, such that the
better of two documents wins with the logistic probability of the difference of their worths.
It is fitted to all pairs of a good and a bad labelled document by the logistic loss on the
differences of their measures. A document then counts as good if its worth is above a
quantile of the labelled ones, chosen by the share of bad ones among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text_arrays as T
from marketlens.llm.quality_rules import LANGUAGES, measure
from marketlens.llm.storage import stored

# Documents are pooled if their worths agree to about STEP; the outermost of the STEPS steps
# take all that lies beyond.
STEP = 1 / 32
STEPS = 2_000
# The threshold's rank among all labelled documents is exact to one part in so many.
RANKS = 100_000


def features(texts: T.Texts) -> np.ndarray:
    """A row of measures per text: shares of character classes, of repeated passages and of
    repeated lines, length of text and words. Nothing but the text is read."""
    found = measure(texts, np.full(len(texts), len(LANGUAGES) - 1))
    n_words = found["n_words"]
    per_word = np.maximum(n_words, 1)
    shares = found["characters"] / np.maximum(found["word_chars"], 1)[:, None]
    lines = np.array([texts.bytes_of(i).count(b"\n") + 1 for i in range(len(texts))])
    size = found["word_chars"] / per_word
    repeats = found["n_repeat_words"] / per_word
    return np.column_stack([
        np.sqrt(shares), shares[:, 1:5] > 0.03, np.sqrt(repeats), repeats > 0.2, found["n_dup_lines"] / lines,
        np.log1p(n_words), n_words < 10, np.minimum(size, 30) / 10, np.abs(np.minimum(size, 30) - 5.5) / 10,
    ]).astype(float)


@dataclass(frozen=True)
class Model:
    """Worths are ``(features - centre) / scale @ weights``; ``threshold`` is the worth from
    which a document counts as good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """From 0 to 1, and 0.5 at the threshold."""
        worth = ((measured - self.centre) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth, -500, 500)))


def _measured(column: pa.Array) -> np.ndarray:
    return np.concatenate([features(part) for _, _, part in T.slices(T.as_texts(column))])


def _summed(rows: DataFrame, width: int, function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the tables that ``function(measures, good)`` gives for batches of labelled documents.

    All tables have the same shape, with ``width`` columns. Spark adds them up line by line: a
    task hands on a row for each line that has numbers in it, and not one for each number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = function(batch["measured"].flatten().to_numpy().reshape(batch.num_rows, -1), batch["good"].to_numpy() == 1)
                total = found if total is None else total + found
        if total is not None:
            used = total.any(axis=1)
            used[-1] = True  # the last line also tells how many there are
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used)), *map(pa.array, total[used].T)], ["line", *columns])

    columns = [f"c{i}" for i in range(width)]
    found = rows.mapInArrow(run, ", ".join(["line long", *(f"{c} double" for c in columns)])).groupBy("line").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    out = np.zeros((max(found["line"].to_pylist(), default=-1) + 1, width))
    out[found["line"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in columns])
    return out


def _steps(worth: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Where documents are pooled: by label, then by worth."""
    return good * STEPS + np.clip(np.rint(worth / STEP) + STEPS // 2, 0, STEPS - 1).astype(int)


def fit(rows: DataFrame, penalty: float = 1e-4) -> Model:
    """Fit the model to all pairs of a good and a bad document by Newton's method.

    ``rows`` has the ``measured`` array and ``good`` (1 or 0) of every labelled document and is
    read several times. Pairs are not listed: documents of one label and nearly the same worth
    meet those of the other label together, with their mean worth, so the work grows with the
    documents and not with their pairs. With documents of one label only, there is nothing to
    compare: all get the score 0.5 or more if they are good, less if they are bad.
    """
    first = rows.select(F.size("measured")).first()
    n = first[0] if first else features(T.as_texts(pa.array([""]))).shape[1]
    found = _summed(rows, n + 1, lambda x, good: np.array([[good.sum(), *x.sum(0)], [(~good).sum(), *(x * x).sum(0)]]))
    n_good, n_bad = found[:, 0] if len(found) else (0, 0)
    if not n_good or not n_bad:
        return Model(np.zeros(n), np.ones(n), np.zeros(n), 1.0 if n_bad else 0.0)
    centre, squares = found[:, 1:] / (n_good + n_bad)
    centre, scale = centre.round(9), (np.sqrt(np.maximum(squares - centre**2, 0)) + 1e-6).round(9)
    pairs, weights = n_good * n_bad, np.zeros(n)

    for _ in range(30):

        def pooled(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            """Number of documents and sum of their measures at each step."""
            x = (x - centre) / scale
            out = np.zeros((2 * STEPS, n + 1))
            np.add.at(out, _steps(x @ weights, good), np.column_stack([np.ones(len(x)), x]))
            return out

        at_step = _summed(rows, n + 1, pooled)
        used = np.flatnonzero(at_step[:, 0] > 0)
        bad, good = used[used < STEPS], used[used >= STEPS]
        count, sums = at_step[:, 0], at_step[:, 1:]
        worth = sums @ weights / np.maximum(count, 1)
        lost = 1 / (1 + np.exp(np.clip(worth[good][:, None] - worth[bad], -500, 500)))
        curved = lost * (1 - lost)
        gradient = (lost @ count[bad] @ sums[good] - count[good] @ lost @ sums[bad]) / pairs - penalty * weights
        share = np.zeros(2 * STEPS)
        share[good], share[bad] = curved @ count[bad], count[good] @ curved

        def spread(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights, share: np.ndarray = share) -> np.ndarray:
            """Products of the measures, weighted by how much the pairs of a document still tell."""
            x = (x - centre) / scale
            return (x * share[_steps(x @ weights, good)][:, None]).T @ x

        across = sums[good].T @ curved @ sums[bad]
        products = _summed(rows, n, spread)
        gradient -= (products @ weights - (share * worth) @ sums) / pairs  # for worths off the mean of their step
        curvature = (products - across - across.T) / pairs + penalty * np.eye(n)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-3:  # what is left is about the square of it
            break

    weights = weights.round(6)  # the order in which tasks end changes later digits
    return Model(centre, scale, weights, _threshold(rows, centre, scale, weights, int(n_good), int(n_bad)))


def _threshold(rows: DataFrame, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, n_good: int, n_bad: int) -> float:
    """The worth that as many labelled documents exceed as are good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["measured"].flatten().to_numpy().reshape(batch.num_rows, len(centre))
            yield pa.RecordBatch.from_arrays([pa.array(((x - centre) / scale) @ weights)], ["worth"])

    # Halfway between the two documents on either side.
    sides = [(n_bad - 0.5) / (n_good + n_bad), (n_bad + 0.5) / (n_good + n_bad)]
    found = rows.mapInArrow(run, "worth double").agg(F.percentile_approx("worth", sides, RANKS)).first()[0]
    return sum(found) / 2


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality") -> Model:
    """Learn from all documents that ``labels`` marks 1 (good) or 0 (bad). Null and other labels
    are left out."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = _measured(batch.column(1))
        starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(starts), pa.array(rows.ravel()))], ["key", "measured"])

    kind = docs.schema[key].dataType.simpleString()
    usable = labels.where(F.col(quality).isin(0, 1)).select(F.col(key).alias("key"), F.col(quality).cast("int").alias("good"))
    # Measured before the join, so that it moves a few numbers per document and no texts.
    measured = docs.select(key, text).mapInArrow(T.map_batches(run), f"key {kind}, measured array<double>")
    return fit(stored(measured.join(usable.hint("merge"), "key").select("measured", "good"), "quality-measures"))


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on, else 0) of every row. Null
    texts count as empty, and those have a score too."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(_measured(batch.column(1)))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [key, "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(T.map_batches(run), f"`{key}` {kind}, score double, predicted int")
