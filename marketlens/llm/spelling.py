"""Group spelling variants: words that one inserted, deleted or replaced character tells apart.

Words are read into two tries, one from the front and one from the back. Every place in a
word then has a pair of nodes: the one that the letters before it lead to, and the one that
the letters after it lead to. Skipping the letter at a place gives such a pair too. Two words
are near exactly if they share a pair that at least one of them reaches by skipping a letter,
so one equality join finds all neighbours. No pair of nodes is shared by more words than there
are letters, which keeps every group small however many words there are.

A node's number is a hash of the letters that lead to it. So any task can number nodes without
seeing the other words; a number shared by accident only costs a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word is a variant of a near one that occurs at least so many times as often.
TIMES_AS_OFTEN = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: runs of Latin letters, with A-Z in
    lower case, of at least ``min_length`` characters. Null texts have no words."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= min_length)
    as_written = runs.groupBy("run").agg(F.count("*").alias("n"))
    return as_written.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _node_pairs(word: Column) -> Column:
    """For each place in a word its pair of nodes: ``skips`` is 0 if no letter is left out
    between the two, 1 if one is, and 2 if that letter repeats the one before it. (Skipping
    either of two equal neighbours leaves the same word; only the first one counts then.)"""

    def pair(i: Column, skipped: int) -> Column:
        again = (i > 0) & (word.substr(i, F.lit(1)) == word.substr(i + 1, F.lit(1)))
        skips = F.when(again, 2).otherwise(1) if skipped else F.lit(0)
        return F.struct(F.xxhash64(F.left(word, i)).alias("front"), F.xxhash64(word.substr(i + 1 + skipped, F.length(word))).alias("back"), skips.alias("skips"))

    size = F.length(word)
    return F.concat(F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0)), F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(i, 1)))


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words once: ``word``, ``n``, ``near`` and ``near_n``. ``words``
    has distinct, non-empty values of ``word``, and ``n``."""
    places = words.select("word", "n", F.explode(_node_pairs(F.col("word"))).alias("at")).select("word", "n", "at.*")
    other = places.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "front", "back", F.col("skips").alias("near_skips"))
    # Both skip a letter: one was replaced. One skips a letter: it was inserted or deleted.
    replaced = (F.col("skips") > 0) & (F.col("near_skips") > 0)
    inserted = F.col("skips") + F.col("near_skips") == 1
    # Spark would take these rows for as few as the words they are made from, and broadcast them.
    found = places.join(other.hint("merge"), ["front", "back"]).where((F.col("word") != F.col("near")) & (replaced | inserted))
    return found.where(F.levenshtein("word", "near") == 1).select("word", "n", "near", "near_n")


def spelling_forms(words: DataFrame) -> DataFrame:
    """Every word with its usual form.

    ``form`` is the near word that occurs most often (of several, the first in code-point
    order) if it occurs at least twice as often as the word, else null; ``form_n`` is its
    count. ``root`` follows forms to the last one; it is the word itself if it has no form.
    ``n_near`` counts the near words. No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near").alias("near"))).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    usual = F.col("near_n") >= TIMES_AS_OFTEN * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")), formed.agg(F.max("n")).first()[0] or 1)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame, most: int) -> DataFrame:
    """Follow every word's form to the last one. Each round doubles how far a word has got.
    Counts at least double with each step, so there are no more steps than doublings of 1 up
    to the largest count."""
    reached, longest = 1, most.bit_length()
    while reached < longest:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        reached *= 2
    return steps
