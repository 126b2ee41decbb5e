"""Quality rules: how far a document's make-up is from that of its language.

Each document is described by two histograms: its characters by class, and its most common
words of the language (articles, prepositions and the like, with all other words counted
together). The average histograms of all documents of a language are that language's
reference. A document is rejected when the Jensen-Shannon distance of one of its histograms
from the reference is too large. Short texts vary a lot by chance, so each distance counts
only from a minimum length on. Two plain rules come first: a document needs a minimum number
of words, and may not consist of repeated passages.

Nothing is shuffled: one pass over the texts adds up the references (five rows at most),
a second one measures and judges each document where it is read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text_arrays as T

# The most common words of each language, in lower case.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he at are this from or an have which",
    "fr": "le la les de des du un une et en que qui est dans pour par sur pas plus au ce il ne se avec sont",
    "de": "der die das den dem des ein eine und in zu von mit ist im für auf nicht sich auch als an es aus bei",
    "es": "el la los las de del un una y en que a es por con para se su lo al no como más o pero sus",
}
OTHER_LANGUAGE = "other"
LANGUAGES = [*COMMON_WORDS, OTHER_LANGUAGE]

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = ["lower", "upper", "digit", "sentence mark", "symbol", "other mark", "letter beyond ASCII"]
N_CLASSES = len(CHARACTER_CLASSES)
N_WORDS = 1 + max(len(v.split()) for v in COMMON_WORDS.values())

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, character_distance double, word_distance double, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    Distances lie between 0 (same make-up) and 1. Even a clean text is at some distance from
    its language by chance, which falls with the square root of its length n. A distance is
    too large above ``limit + chance / sqrt(n)``, and doesn't count in texts under a minimum
    length. Lengths are characters in words for the one histogram, words for the other.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars_for_characters: int = 100
    character_limit: float = 0.1
    character_chance: float = 4.0
    min_words_for_words: int = 50
    word_limit: float = 0.1
    word_chance: float = 2.0


def _class_table() -> np.ndarray:
    """Class of each byte; white space and continuation bytes have none (N_CLASSES)."""
    table = np.full(256, 5, np.uint8)
    table[0x61:0x7B], table[0x41:0x5B], table[0x30:0x3A] = 0, 1, 2
    table[[ord(c) for c in ".,;:!?'\"-()"]] = 3
    table[[ord(c) for c in SYMBOLS]] = 4
    table[0xC0:] = 6
    table[0x80:0xC0] = N_CLASSES
    table[T.WHITE] = N_CLASSES
    return table


_CLASS = _class_table()


def _word_tables() -> list[tuple[np.ndarray, np.ndarray]]:
    """For each language, the sorted hashes of its common words and their columns."""
    out = []
    for language in LANGUAGES:
        listed = COMMON_WORDS.get(language, "").split()
        hashes = np.array([T.word_hash(w) for w in [*listed, *(w.capitalize() for w in listed)]], np.uint64)
        hashes, first = np.unique(hashes, return_index=True)  # "a" may stand for two words of a list
        out.append((hashes, first % max(len(listed), 1) + 1))
    return out


_TABLES = _word_tables()


def language_numbers(languages: list[str | None]) -> np.ndarray:
    """Position in LANGUAGES; unknown and null languages share the last one."""
    known = {name: i for i, name in enumerate(COMMON_WORDS)}
    return np.array([known.get(x, len(known)) for x in languages], np.int64)


def measure(texts: T.Texts, language: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and histograms of each text."""
    n = len(texts)
    spans, hashed = T.words(texts), T.Hasher(texts.data)
    hashes = hashed(spans.start, spans.end)
    classes = _CLASS[texts.data]
    characters = np.stack([np.bincount(classes[a:b], minlength=N_CLASSES + 1)[:N_CLASSES] for a, b in zip(texts.starts, texts.starts[1:])])

    window = np.flatnonzero(spans.text[4:] == spans.text[:-4]) if len(spans.text) > 4 else np.zeros(0, np.int64)
    key = T.mixed(spans.text[window].astype(np.uint64))
    for k in range(5):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[window + k]
    repeats = window[T.occurs_twice(key)]
    in_repeat = np.zeros(len(spans.text), bool)
    for k in range(5):
        in_repeat[repeats + k] = True

    lines = T.lines(texts)
    has_word = np.append(spans.start, len(texts.data) + 1)[np.searchsorted(spans.start, lines.start)] < lines.end
    line_text = lines.text[has_word]
    line_key = hashed(lines.start[has_word], lines.end[has_word]) + T.mixed(line_text.astype(np.uint64))
    distinct = line_text[np.unique(line_key, return_index=True)[1]]

    column = np.zeros(len(hashes), np.int64)
    for number, (table, columns) in enumerate(_TABLES):
        mine = np.flatnonzero(language[spans.text] == number)
        if len(table) and len(mine):
            at = np.minimum(np.searchsorted(table, hashes[mine]), len(table) - 1)
            column[mine] = np.where(table[at] == hashes[mine], columns[at], 0)
    return {
        "n_words": np.bincount(spans.text, minlength=n),
        "word_chars": characters.sum(1),
        "n_symbols": characters[:, 4],
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": np.bincount(spans.text[in_repeat], minlength=n),
        "characters": characters,
        "words": np.bincount(spans.text * N_WORDS + column, minlength=n * N_WORDS).reshape(n, N_WORDS),
    }


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (square root of the divergence in bits) of the rows of two
    arrays of counts or shares; 0 where one of the rows is empty."""
    sums = p.sum(1) * q.sum(1)
    p, q = p / np.maximum(p.sum(1, keepdims=True), 1e-300), q / np.maximum(q.sum(1, keepdims=True), 1e-300)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(sums > 0, np.sqrt(np.maximum(terms.sum(1) / 2, 0)), 0.0)


def _base_failed(found: dict[str, np.ndarray], rules: Rules) -> np.ndarray:
    too_short = found["n_words"] < rules.min_words
    return too_short | (100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"])


def language_references(docs: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The average histograms of every language, over all documents that pass the plain rules.

    Returns ``characters`` and ``words``, a row per entry of LANGUAGES. Languages without a
    list of common words, and rows without a language, share the last entry. A language
    without documents has a row of zeros, from which nothing is distant.
    """
    kinds = {"characters": N_CLASSES, "words": N_WORDS}

    def add_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = {k: np.zeros((len(LANGUAGES), size)) for k, size in kinds.items()}
        language = language_numbers(batch.column(1).to_pylist())
        for lo, hi, texts in T.slices(T.as_texts(batch.column(0))):
            found = measure(texts, language[lo:hi])
            usable = ~_base_failed(found, rules)
            for kind in kinds:
                shares = found[kind] / np.maximum(found[kind].sum(1, keepdims=True), 1)
                np.add.at(total[kind], language[lo:hi][usable], shares[usable])
        rows = [(kind, i, j, v) for kind, a in total.items() for (i, j), v in np.ndenumerate(a) if v]
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.float64()))], ["kind", "language", "place", "total"])

    parts = docs.select(F.col(text), F.col(lang).cast("string")).mapInArrow(T.map_batches(add_up), "kind string, language int, place int, total double")
    out = {k: np.zeros((len(LANGUAGES), size)) for k, size in kinds.items()}
    # At most one row per histogram cell: languages times classes and words.
    for row in parts.groupBy("kind", "language", "place").agg(F.sum("total").alias("total")).collect():
        out[row["kind"]][row["language"], row["place"]] = row["total"]
    return out


def judge(texts: T.Texts, language: np.ndarray, references: dict[str, np.ndarray], rules: Rules) -> dict[str, np.ndarray]:
    """Measures of each text with its distances and the verdict ``kept``."""
    found = measure(texts, language)
    found["character_distance"] = jensen_shannon(found["characters"], references["characters"][language])
    found["word_distance"] = jensen_shannon(found["words"], references["words"][language])
    found["base_failed"] = _base_failed(found, rules)
    n_chars, n_words = np.maximum(found["word_chars"], 1), np.maximum(found["n_words"], 1)
    odd_characters = (n_chars >= rules.min_chars_for_characters) & (found["character_distance"] > rules.character_limit + rules.character_chance / np.sqrt(n_chars))
    odd_words = (n_words >= rules.min_words_for_words) & (found["word_distance"] > rules.word_limit + rules.word_chance / np.sqrt(n_words))
    found["kept"] = ~(found["base_failed"] | odd_characters | odd_words)
    return found


def _judged_batches(texts: pa.Array, languages: pa.Array, references: dict[str, np.ndarray], rules: Rules) -> dict[str, np.ndarray]:
    language = language_numbers(languages.to_pylist())
    parts = [judge(part, language[lo:hi], references, rules) for lo, hi, part in T.slices(T.as_texts(texts))]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def document_measures(docs: DataFrame, references: dict[str, np.ndarray], rules: Rules = Rules(), key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its key, the counts, both distances and the verdict.

    Null texts count as empty and fail the minimum length. Repeated rows and null keys are
    judged like any other row; other columns are not read.
    """
    names = [column.split()[0] for column in MEASURES.split(", ")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _judged_batches(batch.column(1), batch.column(2), references, rules)
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[n]) for n in names)], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text, F.col(lang).cast("string").alias(lang)).mapInArrow(T.map_batches(run), f"`{key}` {kind}, {MEASURES}")


def keep_good(docs: DataFrame, references: dict[str, np.ndarray], rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns as they are."""
    at, lang_at = docs.columns.index(text), docs.columns.index(lang)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_judged_batches(batch.column(at), batch.column(lang_at), references, rules)["kept"]))

    return docs.mapInArrow(T.map_batches(run), docs.schema)
