"""Near-duplicate embeddings through a pivot-permutation index (Amato and Savino, 2008).

A bounded sample of the vectors serves as reference points, the pivots. No two of them are
close, so that a large group of near copies has one pivot and not many, whose order would be
chance for its members. Each vector is described by its nearest pivots and stands in the inverted list of each of them. Vectors that
are close to each other have nearly the same nearest pivots, so only those that share enough
pivots are compared, by their exact cosine.

Equal vectors are grouped first and compared once. A list that grew long is cut into blocks,
and each pair of blocks is compared by a task of its own, so no task ever holds a whole list.
Tasks return numbers of links and a chain through what is linked, not the pairs themselves.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text_arrays as T
from marketlens.llm.components import connected_components
from marketlens.llm.storage import stored

MIN_COSINE = 0.93
NEAREST_PIVOTS = 8
SHARED_PIVOTS = 2
# Cosine below which two vectors can both be pivots.
PIVOTS_APART = 0.8
# Vectors that are looked at for each pivot wanted.
CANDIDATES = 4
# An inverted list is cut into blocks, and a task compares two of them, so many vectors of each at
# a time. Every vector is copied once per block, so there are few: as many as the square root
# of the pieces in the list, and more only where a block would exceed so many values (10 MB).
PIECE = 1000
BLOCK_VALUES = 1_280_000


def choose_pivots(vectors: DataFrame, count: int, key: str = "first", embedding: str = "embedding") -> np.ndarray:
    """Up to ``count`` of the vectors, at unit length: those with the smallest hashes of their
    keys, without any that is close to one before it."""
    rows = vectors.select(embedding, F.xxhash64(key).alias("_order"), key).orderBy("_order", key).limit(CANDIDATES * count).select(embedding).collect()
    return _apart(_unit(np.array([row[0] for row in rows], float)), count) if rows else np.zeros((0, 0))


def _apart(units: np.ndarray, count: int) -> np.ndarray:
    chosen, n = np.empty((min(count, len(units)), units.shape[1])), 0
    for unit in units:
        if n == len(chosen):
            break
        if (chosen[:n] @ unit < PIVOTS_APART).all():
            chosen[n] = unit
            n += 1
    return chosen[:n]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1, scaled first so that very large or small ones keep their precision."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, count: int = NEAREST_PIVOTS) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :count]


def _postings(vectors: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """A row for each vector and each of its nearest pivots. ``pivots`` has an array for each
    length of vectors; their numbers go on from one array to the next."""
    by_length, first = {}, 0
    for some in pivots:
        by_length[some.shape[1]] = first, some
        first += len(some)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        rows, lists, numbers = [], [], []
        for length in np.unique(lengths):
            first, some = by_length[length]
            at = np.flatnonzero(lengths == length)
            near = first + nearest_pivots(_unit(np.array(batch.column("embedding").take(pa.array(at)).to_pylist(), float)), some)
            rows.append(np.repeat(at, near.shape[1]))
            lists += list(np.repeat(near.astype(np.int32), near.shape[1], axis=0))
            numbers.append(near.ravel().astype(np.int32))
        columns = [batch.column(c).take(pa.array(np.concatenate(rows))) for c in ("first", "label", "n", "embedding")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.list_(pa.int32())), pa.array(np.concatenate(numbers))], ["first", "label", "n", "embedding", "near", "pivot"])

    kinds = dict(vectors.dtypes)
    schema = f"first {kinds['first']}, label {kinds['label']}, n long, embedding {kinds['embedding']}, near array<int>, pivot int"
    return vectors.select("first", "label", "n", "embedding").mapInArrow(T.map_batches(run), schema)


def _merged(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``group`` (the smallest row linked with each row) after the rows i and j are linked too."""
    while True:
        a, b = group[i], group[j]
        if (a == b).all():
            return group
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _compare(min_cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links within a block or between two blocks of one inverted list. A pair that shares
        several pivots counts in the list of the lowest one only."""
        units, near = _unit(np.stack(rows["embedding"].to_numpy()).astype(float)), np.stack(rows["near"].to_numpy())
        pivot, is_low = rows["pivot"].iloc[0], (rows["block"] == rows["low"]).to_numpy()
        weight, first = rows["n"].to_numpy(), rows["first"].to_numpy()
        below = near.shape[1] + 1

        def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            close = units[a] @ units[b].T >= min_cosine
            if a is b:
                close = np.triu(close, 1)
            some_a, some_b = close.any(1), close.any(0)
            close, a, b = close[some_a][:, some_b], a[some_a], b[some_b]
            # Shared pivots count 1 above this one, and below it more than all above it together.
            pivots, place = np.unique(near[np.concatenate([a, b])], return_inverse=True)
            has = np.zeros((len(a) + len(b), len(pivots)), np.float32)
            np.put_along_axis(has, place.reshape(len(has), near.shape[1]), 1, 1)
            shared = has[: len(a)] * np.where(pivots < pivot, below, pivots > pivot).astype(np.float32) @ has[len(a) :].T
            i, j = np.nonzero(close & (shared >= min(SHARED_PIVOTS, near.shape[1]) - 1) & (shared < below))
            return a[i], b[j]

        low = _pieces(np.flatnonzero(is_low))
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            pairs = ((a, b) for n, a in enumerate(low) for b in low[n:])
        else:
            pairs = itertools.product(low, _pieces(np.flatnonzero(~is_low)))
        links, group = np.zeros(len(rows)), np.arange(len(rows))
        for a, b in pairs:
            i, j = linked(a, b)
            links += np.bincount(i, weight[j], len(rows)) + np.bincount(j, weight[i], len(rows))
            group = _merged(group, i, j)
        has_links = links > 0
        return pd.DataFrame({"first": first[has_links], "links": links[has_links].astype(np.int64), "with": first[group[has_links]]})

    return run


def _pieces(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[at : at + PIECE] for at in range(0, len(rows), PIECE)]


def near_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``key``, ``n_links`` (other vectors at ``min_cosine`` or more with the same label),
    ``component_id`` (smallest key that links reach) and ``kept`` (whether that is the
    vector's own) of every row.

    A vector that is null, zero, or holds nulls or values that aren't finite has no links, nor
    has one without a label. Vectors are compared with those of the same length, which have
    pivots of their own. Repeated rows are linked with each other.

    The number of pivots is the square root of the number of distinct vectors, so the lists
    stay short as the data grows. Where most vectors are close to each other, there are fewer,
    and comparing them costs up to the square of their number. Links can be missed where two
    vectors share too few nearest pivots.
    """
    values = F.col(embedding)
    usable = F.col(label).isNotNull() & values.isNotNull() & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.when(usable, values).alias("embedding"))
    groups = rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    groups = stored(groups, "vector-groups")
    lengths = groups.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    if not lengths:
        return _result(rows.withColumn("first", F.col("id")).withColumn("n_links", F.lit(0).cast("long")).withColumn("component", F.col("id")), key)
    pivots = [choose_pivots(groups.where(F.size("embedding") == r["length"]), max(32, math.isqrt(r["count"]))) for r in lengths]

    postings = stored(_postings(groups, pivots), "pivot-lists")
    n_blocks = F.greatest(F.ceil(F.sqrt(F.count("*") / PIECE)), F.ceil(F.sum(F.size("embedding")) / BLOCK_VALUES))
    blocks = postings.groupBy("label", "pivot").agg(n_blocks.cast("int").alias("blocks"))
    placed = postings.join(blocks, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
    kind = dict(groups.dtypes)["first"]
    found = stored(paired.groupBy("label", "pivot", "low", "high").applyInPandas(_compare(min_cosine), f"first {kind}, links long, `with` {kind}"), "vector-links")

    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    components = connected_components(found, "first", "with").withColumnRenamed("node", "first")
    known = groups.join(links, "first", "left").join(components, "first", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), "first", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component")
    joined = rows.join(known, (rows["label"] == known["_label"]) & (rows["embedding"] == known["_embedding"]), "left")
    return _result(joined.withColumn("component", F.coalesce("component", "first", "id")), key)


def _result(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
