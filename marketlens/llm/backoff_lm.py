"""Score documents by a word model with stupid backoff (Brants et al., 2007).

The model is a table of n-grams and how often each occurs in all documents: words, pairs of
adjacent words, and the starts of texts. A word after another one scores the share of that
pair among all that follow the first word. If the pair was seen too rarely to say anything,
the word scores its share of all words, times a penalty. As a document's own pairs are
counted too, seeing a pair once says nothing, so pairs count from two occurrences on.

Documents are handled in blocks of neighbours. Each block adds up its own n-grams and sends
each distinct one once to the part of the table that its hash belongs to. So an n-gram that
is in every document costs one entry per block, not one per document. There the entries of
all blocks are added up, and each block gets back the sums for its own n-grams. The answers
are joined to the block's documents, whose words are then scored and summed up. Answers come
in the order of the n-grams' hashes, which the block knows, so they hold nothing but counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import text_arrays as T
from marketlens.llm.storage import free_names, stored

BACKOFF = 0.4
MIN_PAIRS = 2

# Documents in a block at most, and bytes of text after which the next block begins. That is
# looked at every few rows. A text longer than LONG_TEXT has a block of its own.
BLOCK_ROWS = 4096
BLOCK_BYTES = 24_000_000
STEP_ROWS = 16
LONG_TEXT = 500_000
# Bytes of text for each part of the table.
PART_BYTES = 8_000_000
# Distinct n-grams that a task holds before it sends them on.
MAX_HELD = 4_000_000

# Stand for the start of a text, and for any word.
START, ANY_WORD = np.uint64(0), np.uint64(1)

# Most counts are small: they travel as single bytes, and those from this one on separately.
LARGE = 127
COUNTS = "small array<tinyint>, large array<long>"


def with_file_blocks(docs: DataFrame, block: str = "block", text: str = "text", size: int = BLOCK_BYTES, long_text: int = LONG_TEXT) -> DataFrame:
    """``docs``, a table that is read from Parquet files, with the column ``block``: blocks of
    neighbouring rows that hold about ``size`` bytes of text at most."""
    file, row, step, piece = free_names(docs, "file", "row", "step", "piece")
    length = F.coalesce(F.octet_length(text), F.lit(0))
    placed = docs.select("*", F.xxhash64("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    placed = placed.withColumn(step, F.floor(F.col(row) / STEP_ROWS))
    steps = placed.where(length <= long_text).groupBy(file, step).agg(F.sum(length).alias("bytes"))
    before = Window.partitionBy(file, F.floor(F.col(step) * STEP_ROWS / BLOCK_ROWS)).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    pieces = steps.select(file, step, F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / size).alias(piece))
    # Few or no rows: only where texts are long does a block have a second piece.
    later = stored(pieces.where(F.col(piece) > 0), "long-blocks")
    shared = F.xxhash64(file, F.floor(F.col(row) / BLOCK_ROWS), F.coalesce(piece, F.lit(0)))
    joined = placed.join(later, [file, step], "left")
    return joined.select(*(joined[c] for c in docs.columns), F.when(length > long_text, F.xxhash64(file, row)).otherwise(shared).alias(block))


def part_bits(partitions: int, size: int) -> int:
    """Bits of a hash that tell its part of the table, for texts of ``size`` bytes in all: enough
    parts for the shuffle to spread them evenly, and for each one to fit in a task."""
    return max(partitions.bit_length() + 2, (size // PART_BYTES).bit_length())


def score_documents(docs: DataFrame, block: Column | str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_backoff`` (words scored without their predecessor) and ``score`` of
    every row: the mean logarithm per word, higher for more predictable texts. Words are
    compared in lower case (A-Z).

    ``block`` names the block of each row and must depend on the row alone. Scores don't depend
    on it, but neighbours should share one, and the texts of a block must fit in a task.
    Null and empty texts have no words and a null score. Rows with the same or no key are
    scored one by one.
    """
    block = F.col(block) if isinstance(block, str) else block
    keyed = docs.select(F.coalesce(block.cast("long"), F.lit(0)).alias("block"), F.col(key).alias("key"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = part_bits(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size)
    sent = keyed.select("block", "text").mapInArrow(_count_blocks(bits), f"block long, part long, ngrams array<long>, {COUNTS}")
    answers = sent.groupBy("part").applyInArrow(_add_up, f"block long, part long, {COUNTS}")
    kind = docs.schema[key].dataType.simpleString()
    scored = keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score_block, f"key {kind}, n_words long, n_backoff long, score double")
    return scored.withColumnRenamed("key", key)


def _ngrams(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the text it is in, and the hashes of the word before, of itself, and of both."""
    spans = T.words(texts)
    word = T.Hasher(T.LOWER[texts.data])(spans.start, spans.end)
    first = np.diff(spans.text, prepend=-1) != 0
    before = np.where(first, START, np.roll(word, 1))
    return spans.text, before, word, T.mixed(before * np.uint64(3) + word)


def _block_ngrams(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts, and how often each occurs."""
    _, before, word, pair = _ngrams(texts)
    seen = np.concatenate([word, pair, before[before == START], np.full(len(word), ANY_WORD)])
    return _sum_by([(seen, np.ones(len(seen), np.int64))])


def _sum_by(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All distinct n-grams in ascending order, and the sum of the counts of each."""
    ngrams, counts = map(np.concatenate, zip(*counted))
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    first = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]])[: len(ngrams)])
    return ngrams[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy()


def _packed(counts: np.ndarray, starts: np.ndarray) -> list[pa.ListArray]:
    """Counts as lists that begin at ``starts``, in two columns."""
    large = counts >= LARGE
    large_starts = np.concatenate([[0], np.cumsum(large)])[starts]
    return [_lists(np.minimum(counts, LARGE).astype(np.int8), starts), _lists(counts[large], large_starts)]


def _unpacked(table: pa.Table) -> np.ndarray:
    counts = _flat(table, "small").astype(np.int64)
    counts[counts == LARGE] = _flat(table, "large")
    return counts


def _count_blocks(part_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the n-grams of each run of rows of one block; the highest bits of an n-gram's hash
    tell its part of the table."""

    def rows(block: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ngrams, counts = _sum_by(held)
        part = (ngrams >> np.uint64(64 - part_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        columns = [pa.array(np.full(len(starts), block)), pa.array(part[starts]), _lists(ngrams.view(np.int64), starts), *_packed(counts, starts)]
        return pa.RecordBatch.from_arrays(columns, ["block", "part", "ngrams", "small", "large"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1))
            for lo, hi in zip(starts, [*starts[1:], len(blocks)]):
                if held and (blocks[lo] != current or sum(len(n) for n, _ in held) > MAX_HELD):
                    yield rows(current, held)
                    held = []
                current = blocks[lo]
                held += [_block_ngrams(texts) for _, _, texts in T.slices(T.as_texts(batch.column(1).slice(lo, hi - lo)))]
        if held:
            yield rows(current, held)

    return run


def _add_up(sent: pa.Table) -> pa.Table:
    """For each block that sent n-grams to this part of the table: their counts over all blocks,
    in the order of the n-grams."""
    ngrams = _flat(sent, "ngrams").view(np.uint64)
    distinct, sums = _sum_by([(ngrams, _unpacked(sent))])
    block = np.repeat(sent.column("block").to_numpy(), sent.column("ngrams").combine_chunks().value_lengths().to_numpy())
    # A block may have sent an n-gram more than once, from several tasks.
    order = np.lexsort((ngrams, block))
    ngrams, block = ngrams[order], block[order]
    new_block = np.concatenate([[True], block[1:] != block[:-1]])
    new = new_block | np.concatenate([[True], ngrams[1:] != ngrams[:-1]])
    starts = np.flatnonzero(new_block[new])
    part = np.full(len(starts), sent.column("part")[0].as_py())
    return pa.table([pa.array(block[new][starts]), pa.array(part), *_packed(sums[np.searchsorted(distinct, ngrams[new])], starts)], ["block", "part", "small", "large"])


def _score_block(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Score the documents of a block by the counts that it was sent."""
    slices = [(lo, *_ngrams(texts)) for lo, _, texts in T.slices(T.as_texts(docs.column("text")))]
    none = np.zeros(0, np.uint64)
    text = np.concatenate([np.zeros(0, np.int64), *(lo + text for lo, text, *_ in slices)])
    before, word, pair = (np.concatenate([none, *(found[i] for found in slices)]) for i in (2, 3, 4))
    n = len(word)
    ngrams, at = np.unique(np.concatenate([word, pair, [START, ANY_WORD] if n else none]), return_inverse=True)
    counts = _unpacked(answers.sort_by("part")) if n else np.zeros(0, np.int64)
    if len(ngrams) != len(counts):
        raise ValueError("the block of a row must depend on the row alone")
    n_word, n_pair, (n_start, n_all) = counts[at[:n]], counts[at[n : 2 * n]], counts[at[2 * n :]] if n else (1, 1)
    alone = n_pair < MIN_PAIRS
    share = np.where(alone, BACKOFF * n_word / n_all, n_pair / np.where(before == START, n_start, np.roll(n_word, 1)))
    n_words, n_backoff, total = (np.bincount(text, weights, docs.num_rows) for weights in (None, alone, np.log(share)))
    score = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
    return pa.table([docs.column("key"), pa.array(n_words.astype(np.int64)), pa.array(n_backoff.astype(np.int64)), score], ["key", "n_words", "n_backoff", "score"])
