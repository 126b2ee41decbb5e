"""Find secrets in texts: by their form, and by how random their characters look.

Three forms are searched as patterns: values assigned to names such as ``password``, access
keys, and long hexadecimal strings. Any other long string of key characters is judged by two
first-order Markov models over characters, one of random strings and one of ordinary
identifiers and words. The log-likelihood ratio per character tells which of the two more
likely wrote it. Each stretch of such a string is judged by itself, so that an ordinary name
before a secret, as in ``name=value``, doesn't hide it.

All of it runs as built-in functions. Spark can list the matches of a pattern but not where
they are, so a text is also split at the matches: the lengths of the pieces give the places.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import free_names

# Kind, the pattern, which group of a match must have a minimum length, and that length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = [kind for kind, *_ in FORMS] + ["random"]

# What the models judge: stretches of so many key characters, within runs of at least as many.
STRETCH = 20
KEY_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# What the model of ordinary strings learns from: runs of so many of the same characters.
ORDINARY_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+"

# Matches of a text that are placed or masked at a time.
BLOCK = 256

# Training strings of each label come from about so many documents and so many hashes.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_HASHES = 5_000
# Mean log-likelihood ratio per character above which a stretch counts as random. Of strings
# that the models hadn't seen, it finds 99 % of those of 20 random letters, or letters and
# digits, with and without a name before them, and no ordinary string of prose.
RANDOM_FROM = 3.0
# Random strings of letters only have at least so many different ones; rulers have fewer.
LEAST_LETTERS = 8
# A random stretch may begin or end with so many characters of an ordinary neighbour.
BLUR = 8

# Pairs seen so often weigh as much as the second character's own share.
LEAN = 20

# Key characters lie between these ASCII codes.
_LOW, _WIDTH = 43, 80

MASK = "[secret]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """The array cut into arrays of BLOCK items. Appending to an array copies it, so long arrays
    are built block by block."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(items, i, BLOCK))


def places(text: Column, pattern: str) -> Column:
    """Start and end (in characters) and the text of every match, leftmost first, none
    overlapping."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(found, between, lambda match, gap: F.struct(match.alias("found"), gap.alias("gap")))
    pairs = F.filter(pairs, lambda pair: pair["found"].isNotNull())  # one more piece than matches

    def placed(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found")))).alias("spans"))

    def with_start(state: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda sum_, pair: sum_ + pair["gap"] + F.length(pair["found"]))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["blocks"], F.array(F.struct(state["at"].alias("at"), block.alias("pairs")))).alias("blocks"))

    def located(pairs: Column) -> Column:
        none = F.array().cast("array<struct<at:int,pairs:array<struct<found:string,gap:int>>>>")
        blocks = F.aggregate(_blocks(pairs), F.struct(F.lit(0).alias("at"), none.alias("blocks")), with_start)["blocks"]
        empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
        return F.flatten(F.transform(blocks, lambda b: F.aggregate(b["pairs"], F.struct(b["at"].alias("at"), empty.alias("spans")), placed)["spans"]))

    return _let(pairs, located)


def random_strings(spark: SparkSession, hashes: int = SAMPLE_HASHES) -> DataFrame:
    """Strings known to be random, in the alphabets that keys use: hexadecimal, Base64, and
    capitals with digits. They spell out SHA-256 hashes of the numbers up to ``hashes``."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    spelled = F.array(digest, base64, F.regexp_replace(base64, "[+/=]", ""), F.upper(F.regexp_replace(base64, "[+/=]", "")))
    return spark.range(hashes).select(F.explode(spelled).alias("sample"), F.lit(True).alias("is_random"))


def ordinary_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Long words, identifiers and paths of about ``documents`` documents, chosen by a hash of
    their keys. Strings that have the form of a secret are left out."""
    share = documents / max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64(F.lit("ordinary"), key), F.lit(1_000_000)) < share * 1_000_000)
    runs = chosen.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY_RUN), F.lit(0))).alias("sample"))
    return runs.where(~F.col("sample").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{16}")).select("sample", F.lit(False).alias("is_random"))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of adjacent characters, from labelled strings.

    ``samples`` has ``sample`` and ``is_random``. Each label gives one Markov model: how often
    a character follows another one, where pairs that are rarely seen lean on how common the
    second character is. The pairs come back as a flat table, in the order of their ASCII
    codes. Without samples all ratios are 0.
    """
    places_ = F.sequence(F.lit(1), F.length("sample") - 1)
    codes = samples.where(F.length("sample") > 1).select("is_random", F.explode(F.transform(places_, lambda i: _pair(F.col("sample"), i))).alias("pair"))
    counts = {True: [0.0] * _WIDTH**2, False: [0.0] * _WIDTH**2}
    # At most two rows per pair of key characters.
    for label, pair, n in codes.where(F.col("pair").between(0, _WIDTH**2 - 1)).groupBy("is_random", "pair").count().collect():
        counts[label][pair] += n
    random, ordinary = _log_chances(counts[True]), _log_chances(counts[False])
    return [a - b for a, b in zip(random, ordinary)]


def _log_chances(pairs: list[float]) -> list[float]:
    """Logarithm of the chance of each second character, given the first one."""
    total = sum(pairs) + _WIDTH
    alone = [(sum(pairs[second::_WIDTH]) + 1) / total for second in range(_WIDTH)]
    out = []
    for first in range(0, _WIDTH**2, _WIDTH):
        row = pairs[first : first + _WIDTH]
        out += [math.log((n + LEAN * share) / (sum(row) + LEAN)) for n, share in zip(row, alone)]
    return out


def _pair(text: Column, i: Column) -> Column:
    """Place in the model's table of the characters at i and i + 1."""
    one = F.lit(1)
    return (F.ascii(text.substr(i, one)) - _LOW) * _WIDTH + F.ascii(text.substr(i + 1, one)) - _LOW


def _random_stretches(text: Column, model: list[float]) -> Column:
    """A string of key characters as ``0`` and ``1``: whether the stretch that begins at each
    character has a mean log-likelihood ratio above RANDOM_FROM."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")
    size = F.length(text)

    def ratios(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), size - 2), lambda i: F.get(table, F.get(codes, i) * _WIDTH + F.get(codes, i + 1)))

    def judged(ratios: Column) -> Column:
        def is_random(i: Column) -> Column:
            total = F.aggregate(F.slice(ratios, i, STRETCH - 1), F.lit(0.0), lambda sum_, x: sum_ + x)
            return F.when(total > RANDOM_FROM * (STRETCH - 1), "1").otherwise("0")

        return F.array_join(F.transform(F.sequence(F.lit(1), size - STRETCH + 1), is_random), "")

    return _let(_let(F.transform(F.split(text, ""), lambda c: F.ascii(c) - _LOW), ratios), judged)


def _to_separator(text: Column, side: int) -> Column:
    """Characters before the first (``side`` 1) or after the last (-1) ``=`` or ``/``; all if
    there is none."""
    return F.least(*(F.length(F.substring_index(text, mark, side)) for mark in "=/"))


def random_parts(text: Column, model: list[float]) -> Column:
    """Start and end of the random parts of a string of key characters. They reach from one
    ``=`` or ``/`` or end of the string to another."""
    size = F.length(text)

    def part(s: Column) -> Column:
        first, last = s["start"], s["end"] + STRETCH - 1
        head, tail = text.substr(first + 1, F.lit(BLUR)), text.substr(last - BLUR + 1, F.lit(BLUR))
        name, rest = _to_separator(head, 1), _to_separator(tail, -1)
        start = F.when((first > 0) & (name < BLUR), first + name + 1).otherwise(first - _to_separator(text.substr(F.lit(1), first), -1))
        end = F.when((last < size) & (rest < BLUR), last - rest - 1).otherwise(last + _to_separator(text.substr(last + 1, size), 1))
        return F.struct(start.alias("start"), end.alias("end"))

    def is_key(s: Column) -> Column:
        found = text.substr(s["start"] + 1, s["end"] - s["start"])
        return found.rlike("[A-Za-z]") & (found.rlike("[0-9]") | (F.size(F.array_distinct(F.split(found, ""))) >= LEAST_LETTERS))

    stretches = _let(_random_stretches(text, model), lambda flags: places(flags, "1+"))
    return F.filter(F.array_distinct(F.transform(stretches, part)), is_key)


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the column ``spans``: kind, start and end (in characters, end exclusive)
    of every secret, by start and then by kind as listed in KINDS. It replaces an input
    column of that name. Digits only, such as dates, and rulers of a few letters are never
    random strings. Random strings that touch a secret found by its form are part of it and not
    listed again. Null and empty texts have no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def listed(pattern: str, rank: int, wanted) -> Column:
        kept = F.filter(places(body, pattern), wanted)
        return F.when(body.rlike(pattern), F.transform(kept, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"]))).otherwise(none)

    def long_enough(pattern: str, group: int, length: int):
        return lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= length

    forms = [listed(pattern, rank, long_enough(pattern, group, length)) for rank, (_, pattern, group, length) in enumerate(FORMS)]
    (at,) = free_names(docs, "forms")
    found = docs.withColumn(at, F.concat(*forms))
    parts = F.transform(places(body, KEY_RUN), lambda s: F.transform(random_parts(s["found"], model), lambda p: F.struct((s["start"] + p["start"]).alias("start"), F.lit(len(FORMS)).alias("rank"), (s["start"] + p["end"]).alias("end"))))
    random = F.when(body.rlike(KEY_RUN), F.flatten(parts)).otherwise(none)
    apart = F.filter(random, lambda s: ~F.exists(at, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(F.array_sort(F.concat(at, apart)), lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"], s["end"]))
    return found.withColumn(spans, named).drop(at)


def mask_secrets(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span replaced by ``mask``; spans that overlap give one mask.

    ``spans`` are in order of their starts. The text is cut into one piece for each block of
    spans first, since finding a place in a text takes longer the further on it is.
    """

    def with_piece(state: Column, block: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        piece = F.struct(state["at"].alias("at"), text.substr(state["at"] + 1, end - state["at"]).alias("text"), F.transform(block, lambda s: F.struct(s["start"], s["end"])).alias("spans"))
        return F.struct(end.alias("at"), F.concat(state["pieces"], F.array(piece)).alias("pieces"))

    def masked(piece: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            before = piece["text"].substr(state["at"] - piece["at"] + 1, span["start"] - state["at"])
            out = F.concat(state["out"], F.when(span["start"] >= state["at"], F.concat(before, F.lit(mask))).otherwise(""))
            return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

        return F.aggregate(piece["spans"], F.struct(F.lit("").alias("out"), piece["at"].alias("at")), step)["out"]

    none = F.array().cast("array<struct<at:int,text:string,spans:array<struct<start:int,end:int>>>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("pieces"))
    cut = F.aggregate(_blocks(spans), start, with_piece)
    whole = _let(cut, lambda c: F.concat(F.array_join(F.transform(c["pieces"], masked), ""), text.substr(c["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
