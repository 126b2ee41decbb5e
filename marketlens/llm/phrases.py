"""Find phrases: words that stand together far more often than their own counts explain.

Counting words, pairs and triples of a large corpus one after another would send every word
over the network several times. Here only the longest windows are counted: each word with the
words that follow it, padded where its piece of text ends. A window's count is shared by all
its beginnings, so ROLLUP gets the counts of the shorter phrases by summing, without another
look at the texts.

Most windows are too rare to be phrases and matter only for those sums. They are cut down to
their beginnings before ROLLUP. For this, windows are dealt into parts by their first word, so
that a part holds all windows of its words and has a bounded size. Words that begin a large
share of all windows are dealt by their first two words instead, and such pairs by all three;
ROLLUP completes their sums. A block of texts sends its windows of one part as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import text_arrays as T
from marketlens.llm.storage import stored

MIN_COUNT = 10
TOP = 2_000
# A phrase is part of a longer one that has at least this percentage of its occurrences.
PART_OF = 50
UNKNOWN_LANGUAGE = "und"

# Windows are counted in blocks of about so many bytes of text before they are sent, and a part
# gets the windows of about so many bytes.
BLOCK_BYTES = 3_000_000
PART_BYTES = 8_000_000
# Words and pairs that begin over one in so many windows (or a quarter of a part), judged by a
# sample of documents, are spread over parts. The choice never changes a count.
HOT_SHARE = 1_000
HOT_SAMPLE = 0.01

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True


@dataclass
class Windows:
    """Distinct windows of three words and how often each occurs (``n``), in order.

    ``lang`` and the rows of ``words`` are places in ``languages`` and ``spellings``; a word that
    is missing has the place after the last. Windows with the same ``pair`` have the same
    language and first two words.
    """

    languages: pa.Array
    spellings: pa.Array
    lang: np.ndarray
    words: np.ndarray
    pair: np.ndarray
    n: np.ndarray


def _strings(data: np.ndarray, between: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Words of the given sizes, which are all of ``data`` that is not ``between``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[~between]))


def _distinct(languages: pa.Array, spellings: pa.Array, lang: np.ndarray, words: np.ndarray, n: np.ndarray | None = None) -> Windows:
    """Add up alike windows; without ``n`` each counts once."""
    base = len(spellings) + 1
    pairs, pair = np.unique((lang * base + words[0]) * base + words[1], return_inverse=True)
    keys = pair * base + words[2]
    if n is None:
        keys, n = np.unique(keys, return_counts=True)
    else:
        keys, at = np.unique(keys, return_inverse=True)
        n = np.bincount(at, n, len(keys)).astype(np.int64)
    pair, third = np.divmod(keys, base)
    first, second = np.divmod(pairs, base)
    lang, first = np.divmod(first, base)
    return Windows(languages, spellings, lang[pair], np.stack([first[pair], second[pair], third]), pair, n)


def count_windows(texts: pa.Array, langs: pa.Array) -> Windows:
    """The windows of all texts. A-Z count as lower case. Windows at the end of a piece have
    fewer words."""
    flat = T.as_texts(texts)
    data = T.LOWER[flat.data]
    spans = T.words(T.Texts(data, flat.starts), _BETWEEN)
    coded = _strings(data, _BETWEEN[data], spans.end - spans.start).dictionary_encode()
    ids, missing = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    piece = np.cumsum(_BREAK[data])[spans.start] + spans.text  # grows with every break and every text
    words = np.full((3, len(ids)), missing)
    for ahead in range(3):
        stays = piece[ahead:] == piece[: len(ids) - ahead]
        words[ahead, : len(stays)] = np.where(stays, ids[ahead:], missing)
    languages = langs.dictionary_encode()
    return _distinct(languages.dictionary, coded.dictionary, languages.indices.to_numpy().astype(np.int64)[spans.text], words)


def _beginnings(found: Windows) -> np.ndarray:
    """Numbers that stand for the first word, the first two and all three words of each window,
    with its language; they are the same in every task."""

    def hashes(strings: pa.Array) -> np.ndarray:
        flat = T.as_texts(strings)
        return np.append(T.Hasher(flat.data)(flat.starts[:-1], flat.starts[1:]), np.uint64(0))

    key, words, out = hashes(found.languages)[found.lang], hashes(found.spellings), []
    for place in found.words:
        key = T.mixed(key * np.uint64(3) + words[place])
        out.append(key)
    return np.stack(out).view(np.int64)


def _windows_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
    for block in _blocks(batches):
        found = count_windows(block["text"].combine_chunks(), block["lang"].combine_chunks())
        if len(found.n):
            yield found
        del block, found
        pa.default_memory_pool().release_unused()  # a worker keeps its memory between tasks


def _hot_beginnings(known: DataFrame, parts: int) -> np.ndarray:
    """Words and pairs that begin a large share of the windows of a sample of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _windows_of_blocks(batches):
            for size, keys in enumerate(_beginnings(found)[:2], 1):
                keys, at = np.unique(keys, return_inverse=True)
                n = np.bincount(at, found.n).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), size)), pa.array(keys), pa.array(n)], ["size", "beginning", "n"])

    counted = known.sample(HOT_SAMPLE, seed=1).mapInArrow(run, "size long, beginning long, n long")
    counted = stored(counted.groupBy("size", "beginning").agg(F.sum("n").alias("n")), "phrase-beginnings")
    total = counted.where("size = 1").agg(F.sum("n")).first()[0] or 0
    hot = counted.where(F.col("n") * max(HOT_SHARE, 4 * parts) > total).select("beginning")
    return np.sort(hot.toArrow()["beginning"].to_numpy())


def _packed(found: Windows, parts: int, hot: np.ndarray) -> pa.RecordBatch:
    """The windows as a row for each part and language; those of ``split`` pairs, which go to
    several parts, have a row of their own. Words end with a line feed, which no word holds."""
    one, two, three = _beginnings(found)
    spread = np.isin(one, hot)
    split = spread & np.isin(two, hot)
    part = np.where(split, three, np.where(spread, two, one)) % parts
    kind = (part * len(found.languages) + found.lang) * 2 + split
    order = np.argsort(kind, kind="stable")  # alike words side by side take less room
    kind = kind[order]
    first = np.flatnonzero(np.diff(kind, prepend=-1))
    at = np.append(first, len(kind))
    text = pa.large_string()
    spellings = pa.concat_arrays([found.spellings, pa.array([""], text)])  # the empty word stands for a missing one
    ended = pc.binary_join_element_wise(spellings, pa.scalar("", text), pa.scalar("\n", text))
    columns = []
    for place in found.words:
        _, offsets, data = ended.take(pa.array(place[order])).buffers()
        starts = np.frombuffer(offsets, np.int64)[at].astype(np.int32)
        columns.append(pa.StringArray.from_buffers(len(first), pa.py_buffer(starts), data))
    n = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(found.n[order].astype("<i4"))])
    lang = found.languages.take(pa.array(found.lang[order][first])).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(part[order][first]), lang, pa.array(split[order][first]), *columns, n], ["part", "lang", "split", "w1", "w2", "w3", "n"])


def _cut_down(rows: pa.Table, min_count: int, split: bool) -> pa.Table:
    """Add up the windows of a part that have one language. Frequent ones stay; what the others
    count goes to their pair, or to its first word if even the pair is rare. Pairs that are
    ``split`` have more windows in other parts and may be frequent over all."""
    n = np.frombuffer(b"".join(rows["n"].to_pylist()), "<i4")
    data = np.concatenate([T.as_texts(rows[name]).data for name in ("w1", "w2", "w3")])
    between = data == 10
    coded = _strings(data, between, np.diff(np.flatnonzero(between), prepend=-1) - 1).dictionary_encode()
    found = _distinct(rows["lang"][:1].combine_chunks(), coded.dictionary, np.zeros(len(n), np.int64), coded.indices.to_numpy().astype(np.int64).reshape(3, -1), n)
    frequent = found.n >= min_count
    pairs, first = np.unique(found.pair, return_index=True)
    total = np.bincount(found.pair, found.n).astype(np.int64)
    others = np.bincount(found.pair, found.n * ~frequent).astype(np.int64)
    common = (total >= min_count) | split
    ones, at = np.unique(found.words[0, first[~common]], return_inverse=True)
    rest = np.bincount(at, others[~common], len(ones)).astype(np.int64)

    missing = len(coded.dictionary)
    kept, pairs = found.words[:, frequent], found.words[:2, first[common]]
    columns = [np.concatenate([kept[0], pairs[0], ones]), np.concatenate([kept[1], pairs[1], np.full(len(ones), missing)])]
    columns.append(np.concatenate([kept[2], np.full(len(pairs[0]) + len(ones), missing)]))
    spellings = pa.concat_arrays([coded.dictionary, pa.array([""], pa.large_string())])
    spellings = pc.if_else(pc.equal(spellings, ""), pa.scalar(None, pa.large_string()), spellings).cast(pa.string())
    n = pa.array(np.concatenate([found.n[frequent], others[common], rest]))
    return pa.table([pa.repeat(rows["lang"][0], len(n)), *(spellings.take(pa.array(c)) for c in columns), n], ["lang", "w1", "w2", "w3", "n"])


def windows(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """Windows of all texts (``lang``, ``w1``, ``w2``, ``w3``, ``n``), rare ones cut down to their
    beginnings. Their counts add up to those of all phrases that occur ``min_count`` times."""
    known = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")).where("text is not null")
    parts = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    hot = _hot_beginnings(known, parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _windows_of_blocks(batches):
            yield _packed(found, parts, hot)

    def add_up(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _cut_down(rows, min_count, key[2].as_py())

    sent = known.mapInArrow(send, "part long, lang string, split boolean, w1 string, w2 string, w3 string, n binary")
    return sent.groupBy("part", "lang", "split").applyInArrow(add_up, "lang string, w1 string, w2 string, w3 string, n long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in runs of about BLOCK_BYTES."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * BLOCK_BYTES // (4 * max(batch.nbytes, 1)))
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            held.append(part)
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``size``, ``phrase`` (words joined by spaces) and ``n`` of all phrases of one to
    three words that occur ``min_count`` times or more within pieces of text, overlaps
    included; and one row of size 0 per language with the number of its words."""
    summed = windows(docs, text, lang, min_count).rollup("lang", "w1", "w2", "w3")
    summed = summed.agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out")).where("left_out < 15")
    size = F.lit(3) - F.bit_count("left_out")
    whole = F.size(F.array_compact(F.array("w1", "w2", "w3"))) == size  # else the last word is missing
    found = summed.withColumn("size", size.cast("int")).where(whole & ((F.col("n") >= min_count) | (F.col("size") == 0)))
    return found.select("lang", "size", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "n")


def _exact(count: str) -> Column:
    """A count as a number whose products have room for 38 digits."""
    return F.col(count).cast("decimal(19,0)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase that occurs ``a`` times is cut in two at each place; with ``l`` and ``r`` the
    counts of the parts, the cut scores 1,000,000 * a * a / (l * r), rounded down, and the
    lowest score counts (of equal ones the earliest cut). Phrases are left out if a longer
    one holds them in half of their occurrences or more. Ranks go by score, then count, both
    descending, then by the phrase's bytes.

    Returns ``lang`` (``und`` if null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``. Null and empty texts have no phrases; repeated rows count
    each time; no rows give no rows.
    """
    counts = stored(phrase_counts(docs, text, lang, min_count), "phrase-counts")
    candidates = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def words(first: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    longer = candidates.where("size = 3").select("lang", F.explode(F.array(words(1, F.lit(2)), words(2, F.lit(2)))).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    own = F.coalesce(100 * F.col("within") < PART_OF * F.col("a"), F.lit(True))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(own)

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", words(1, F.col("k")).alias("head"), words(F.col("k") + 1, F.size("words")).alias("tail"))
    parts = counts.where("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    square, product = _exact("a") * _exact("a") * F.lit(1_000_000), _exact("l") * _exact("r")
    # ``%`` keeps the division exact: what is left over is taken off first.
    cuts = cuts.withColumn("score", ((square - square % product) / product).cast("long"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # The best of each of many shares first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = counts.where("size = 0").select("lang", "n")  # one row per language
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
