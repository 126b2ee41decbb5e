"""SimHash near-duplicates, found through the Golay code.

A document's 64-bit fingerprint sums up the hashes of its word shingles, so near copies
differ in few bits. To find all pairs within three bits without comparing all pairs, a
fingerprint is cut into three segments, each padded to a 23-bit word of the binary Golay
code. That code is perfect: every word lies within three bits of exactly one codeword. Two
words that differ in one bit at most always share a codeword if one side names its nearest
codeword and the other side names that one and, where it is three bits away, the five
codewords at four bits.

Three differing bits fall on three segments in one of two ways. Either one segment has none,
and then one of the other two has at most one; or every segment has exactly one. Each way
gives join keys of 33 bits and more: the equal segment with a codeword of another one, or
codewords of all three. Every candidate is then checked by counting its differing bits.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text_arrays as T
from marketlens.llm.components import connected_components
from marketlens.llm.storage import free_names, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Lowest bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint_texts(texts: T.Texts, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The unsigned fingerprint of each text.

    A-Z count as lower case. Words joined by single spaces form the shingles, repeats
    included; a text with fewer words is one shingle, a text without words has fingerprint 0.
    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    out = np.zeros(len(texts), ">u8")
    white = T.WHITE[texts.data]
    after_word = np.concatenate([[False], ~white[:-1]])
    kept = ~white | after_word  # one white space character at most between two words
    joined = np.where(white, np.uint8(0x20), T.LOWER[texts.data])[kept].tobytes()
    place = np.concatenate([[0], np.cumsum(kept)])
    spans = T.words(texts)
    start, end = place[spans.start], place[spans.end]
    first = np.searchsorted(spans.text, np.arange(len(texts) + 1))
    digest = xxhash.xxh64_digest
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if a == b:
            continue
        size = min(shingle, b - a)
        pieces = zip(start[a : b - size + 1].tolist(), end[a + size - 1 : b].tolist())
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in pieces])
        out[i] = np.packbits(2 * _ones(np.frombuffer(hashes, np.uint8)) > len(hashes) // 8).view(">u8")[0]
    return out.astype(np.uint64)


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the 8-byte hashes have each bit set, the highest bit first."""
    block = 8 * 60_000  # a count must fit 16 bits
    parts = (np.unpackbits(hashes[k : k + block]).reshape(-1, 64) for k in range(0, len(hashes), block))
    return sum(np.add.reduce(bits, axis=0, dtype=np.uint16).astype(np.int64) for bits in parts)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every row. Null texts
    count as empty; repeated rows and null keys are kept."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint_texts(part, shingle) for _, _, part in T.slices(T.as_texts(batch.column(1)))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found).view(np.int64))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(T.map_batches(run), f"`{key}` {kind}, fingerprint long")


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By rule from the code's generator polynomial, for each remainder (syndrome) of a word:
    the error pattern to its nearest codeword, and what to add to that codeword's number to
    get those of the other codewords within four bits; and remainders of the upper 12 bits."""
    generator = 0b101011100011

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= generator << (bit - 11)
        return word

    upper = np.array([remainder(i << 11) for i in range(4096)])
    codewords = np.array([(i << 11) ^ int(upper[i]) for i in range(4096)])
    light = codewords[np.bitwise_count(codewords) == 7]
    errors, others = np.zeros(2048, np.int64), np.full((2048, 5), -1, np.int64)
    bits = [0, *(1 << i for i in range(23))]
    for i in range(24):
        for j in range(i + 1 if i else 1):
            for k in range(j + 1 if j else 1):
                error = bits[i] | bits[j] | bits[k]
                at = remainder(error)
                errors[at] = error
                if error.bit_count() == 3:
                    others[at] = light[light & error == error] >> 11
    return errors, others, upper


_ERRORS, _OTHERS, _UPPER = _golay_tables()


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """A row of six codeword numbers per 23-bit word: the nearest one first, then those at
    four bits where the nearest is three bits away, else -1."""
    syndrome = _UPPER[words >> 11] ^ (words & 2047)
    nearest = (words ^ _ERRORS[syndrome]) >> 11
    others = _OTHERS[syndrome]
    return np.column_stack([nearest, np.where(others >= 0, others ^ nearest[:, None], -1)])


def join_keys(prints: np.ndarray, asking: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, as (position of the fingerprint, key).

    Any two fingerprints within three bits have a key in common between the asking side of
    the one and the answering side of the other.
    """
    parts = [((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    near = [codeword_numbers(part) for part in parts]
    rows, keys = [], []

    def add(kind: int, base: np.ndarray, wide: list[np.ndarray]) -> None:
        """One key for each choice of codewords from the wide lists."""
        row, key = np.arange(len(prints)), base
        for numbers in wide:
            chosen = numbers[row]
            at, column = np.nonzero(chosen >= 0)
            row, key = row[at], key[at] << 12 | chosen[at, column]
        rows.append(row)
        keys.append(key << 3 | kind)

    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        add(kind, parts[i], [near[j][:, :1] if asking else near[j]])
    add(6, np.zeros(len(prints), np.int64), [near[s][:, :1] if (s == 1) != asking else near[s] for s in range(3)])
    return np.concatenate(rows), np.concatenate(keys)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """All pairs ``a < b`` of the distinct ``fingerprint`` values that differ in one to three bits."""

    def side(asking: bool, name: str) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = batch.column(0).to_numpy()
            row, key = join_keys(values.view(np.uint64), asking)
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], ["key", name])

        return prints.select("fingerprint").mapInArrow(T.map_batches(run), f"key long, {name} long")

    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    # Spark judges the sides by the table of fingerprints, though each of those has dozens of
    # keys. Without the hint it would gather all keys of one side in the driver to broadcast them.
    return side(True, "a").join(side(False, "b").hint("merge"), "key").where(close).select("a", "b").distinct()


def _links(groups: DataFrame) -> DataFrame:
    """Fingerprints within three bits, as links between the ``first`` keys of their groups."""
    # The groups grow with the documents, so neither join may broadcast them.
    ends = [groups.select(F.col("fingerprint").alias(x), F.col("first").alias(f"first_{x}")).hint("merge") for x in ("a", "b")]
    return near_fingerprints(groups).join(ends[0], "a").join(ends[1], "b").select("first_a", "first_b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row: the smallest key of all
    documents that links between fingerprints at three bits or fewer reach.

    Documents with equal fingerprints, empty texts among them, are grouped before any join,
    so thousands of copies cost no more than one. Rows with a null key get the component of
    their fingerprint, which is null if no row there has a key. No rows give no rows.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprint-groups")
    found = connected_components(_links(groups), "first_a", "first_b")
    component = groups.join(found, groups["first"] == found["node"], "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(component, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the text with the smallest
    key stays, once, with all its columns.

    A key may stand before several texts. Each text is judged by itself then, so one that has
    no near-duplicate always stays. Rows without a key can't be told apart and stay as they are.
    """
    (row,) = free_names(docs, "row")
    known = docs.where(F.col(key).isNotNull()).withColumn(row, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    found = near_duplicates(known, row, text, shingle)
    first = found.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return known.join(first, row, "left_semi").dropDuplicates([row]).drop(row).unionByName(docs.where(F.col(key).isNull()))
