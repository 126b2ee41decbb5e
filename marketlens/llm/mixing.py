"""Mix the documents of several sources to target weights by Poisson replication.

A source that should make up more of the result than it does of the input is repeated, one
that should make up less is thinned. Each document's number of copies is drawn from the
Poisson distribution whose mean is its source's repetition rate, by inverting the
distribution at a number hashed from the document and a seed. So every document decides for
itself, a rerun of a lost task draws the same numbers, and no source is ever gathered in one
place, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import free_names

# Larger rates are drawn as the sum of several draws, which keeps each source's table at 1 KB.
LARGEST_RATE = 32
# The tables of so many sources take 20 MB at most; with more sources Spark chooses the join.
BROADCAST_SOURCES = 20_000


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", temperature: float = 2.0, size: float = 1.0) -> DataFrame:
    """``source``, ``n_docs`` and ``rate``: the mean number of copies of a source's documents.

    ``weights`` has columns ``source`` and ``weight``. Weights need not sum to 1; a source
    that has none, or one that is null or negative, is left out of the mix (rate 0). Without
    ``weights``, a source of n documents gets the weight ``n ** (1 / temperature)``, which
    lifts small sources. Rates are such that ``size`` times the number of documents comes
    out on average. A null source is a source of its own.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n_docs", F.lit(1 / temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("name")).agg(F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"))
        weighted = counts.join(given, counts["source"].eqNullSafe(given["name"]), "left").select("source", "n_docs", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighted.agg(F.struct(F.sum("n_docs").alias("docs"), F.sum("weight").alias("weight"))).scalar()
    share = F.try_divide(F.col("weight"), total["weight"])
    return weighted.select("source", "n_docs", F.coalesce(share * total["docs"] * size / F.col("n_docs"), F.lit(0.0)).alias("rate"))


def poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events, up to where they reach 1 in doubles.

    Logarithms of the single probabilities keep large rates from underflowing.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("table"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(rate) - F.ln(k)
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["table"], F.array(total)).alias("table"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["table"])


def uniform(*of: Column) -> Column:
    """A number from 0 to 1 (exclusive) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(2**53))


def mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 17, source: str = "source", key: str = "doc_id", temperature: float = 2.0, size: float = 1.0, copy: str | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as it was drawn, in a random order over all files.

    ``copy`` names an optional column that numbers the copies of a row from 0; an input
    column of that name is replaced. See ``repetition_rates`` for the other parameters.
    Rows that repeat a key are drawn alike. Rows without a key draw by all their values.
    The same input and seed give the same rows. Every row goes to a partition and a place
    in it by a hash, so partitions are even whatever the sources are.
    """
    source_at, table, draws, number, place = free_names(docs, "source_at", "table", "draws", "number", "place")
    n_draws = F.greatest(F.ceil(F.col("rate") / LARGEST_RATE), F.lit(1)).cast("int")
    rates = repetition_rates(docs, weights, source, temperature, size).select(F.col("source").alias(source_at), n_draws.alias(draws), poisson_table(F.col("rate") / n_draws).alias(table))
    if rates.select(source_at).limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    identity = F.coalesce(F.xxhash64(F.lit(seed), F.when(F.col(key).isNotNull(), F.col(key))), F.lit(0))
    identity = F.when(F.col(key).isNotNull(), identity).otherwise(F.xxhash64(F.lit(seed), *(F.col(c) for c in docs.columns)))
    each = F.transform(F.sequence(F.lit(1), F.col(draws)), lambda draw: uniform(identity, draw))
    drawn = F.aggregate(each, F.lit(0), lambda sum_, u: sum_ + F.size(F.filter(F.col(table), lambda p: p <= u)))
    copies = F.when(F.col(table).isNull() | (drawn == 0), F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), drawn - 1))
    repeated = docs.join(rates, docs[source].eqNullSafe(F.col(source_at))).withColumn(number, F.explode(copies))
    mixed = repeated.withColumn(place, F.xxhash64(F.lit(seed + 1), identity, F.col(number))).drop(source_at, table, draws)
    mixed = mixed.repartition(place).sortWithinPartitions(place)
    kept = [c for c in docs.columns if c != copy]
    return mixed.select(*kept, *([F.col(number).alias(copy)] if copy else []))
