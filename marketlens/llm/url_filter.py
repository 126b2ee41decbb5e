"""Judge web addresses: by rules, and where no rule fits, by the words they are made of.

Names of hosts are often words run together, such as ``bestcasinobonus``. The most likely split
of a name into words is found with the words' own frequencies (Viterbi's algorithm on a unigram
model), learned from the texts of the pages. A naive Bayes classifier, learned from labelled
addresses, then tells from the words whether the address looks like gambling, doubtful
medicine, advertising servers and the like.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that make up at least one in so many words of the pages are known to the model. So
# there are at most so many of them.
KNOWN_WORDS = 200_000
# Each further letter of an unknown word makes it so many times less likely.
PER_LETTER = 10
# Share of addresses expected to be unwanted, and what an unseen word counts in each class.
UNWANTED = 0.2
SMOOTHING = 0.1
MAX_WORD = 30

# Labelled addresses: words of the host, then those of the path after a slash.
UNWANTED_NAMES = """
online casino/bonus; royal casino slots/play; poker room/signup bonus; texas poker stars; lucky slots/free spins; jackpot slots
win big casino/register; win real money/casino; win prizes/claim; mobile casino games/jackpot; vegas casino club; casino poker bonus
casino blog/bonus; betting blog/tips; sports bets/odds; live bets/bonus; best betting tips; bet now/odds; lottery jackpot/claim prize; roulette and blackjack; football bets
diet pills/order; discount pills/buy now; sleeping pills online; viagra store/order; cialis online/buy; pharmacy without prescription
steroids shop; click ads/pixel; banner ads/click; ads server/track; popup ads/redirect; ad tracker/pixel; tracking pixel/collect
ads network/track clicks; mobile ads exchange; video ads/impression; click track/redirect; click farm; content farm/articles
spam mail list/buy; bulk spam sender; comment spam tools; link farm/buy backlinks; buy backlinks/order; cheap replica watches; fake watches
payday loans/apply now; quick loans no credit; get rich fast/signup; crypto doubler/claim; free followers/buy likes
adult webcams/live; adult films/watch; adult dating blog; adult chat rooms; xxx videos; free porn tube; escorts tonight; cracked software keygen; warez downloads/keygen
""".replace("\n", ";")
ORDINARY_NAMES = """
city news/world articles; daily weather/forecast; public library/books catalog; high school/sports calendar; state university/research
family farm/organic vegetables; dairy farm shop/products; running track club/results; race track history; music track reviews/album
free software project/download; free books/read online; open source tools/docs; cheap flights guide/travel; cheap recipes/dinner
travel blog/places; garden blog/plants; cooking recipes/bread; science journal/articles; history museum/visit; art gallery/visit
online courses/learn; online dictionary/word; mail service/help; local classified ads; credit union/about; watch repair/contact
city hospital/patients; health advice/articles; pharmacy school/admissions; children stories/read; football club/win loss record
developer forum/questions; code examples/docs; photo album/family; film reviews/articles; book store/order; bike shop/buy
concert tickets/buy; used cars/buy; flower shop/order; board games club/play; video lessons/play; bank/register; mobile phones/buy
live music/concerts; real estate/houses; big data course; money and banking/lessons; event calendar/register; network tools/help
""".replace("\n", ";")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the host and its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path without query and fragment. Both are empty
    for null and for text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Host, path and verdict of the longest rule that fits, or null. Of equally long ones the
    one with the longer host counts, then the earlier one. Meant for hundreds of rules."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")))
        for r in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,allow:boolean>")


def word_shares(pages: DataFrame, html: str = "html", known: int = KNOWN_WORDS) -> dict[str, float]:
    """Words of the pages' texts, with the share of all words that each one makes up, for
    those that make up one in ``known`` or more."""
    text = F.regexp_replace(F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    found = pages.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z]{2,}"), F.lit(0))).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    counts = found.groupBy(F.lower("run").alias("word")).agg(F.sum("n").alias("n"))
    total = found.agg(F.sum("n")).first()[0] or 0
    return {row["word"]: row["n"] / total for row in counts.where(F.col("n") * known >= total).collect()}


def labelled_names(unwanted: str = UNWANTED_NAMES, ordinary: str = ORDINARY_NAMES) -> list[tuple[list[str], bool]]:
    """The words of each labelled address, and whether it is unwanted."""
    return [(re.findall("[a-z]+", name), label) for names, label in ((unwanted, True), (ordinary, False)) for name in names.split(";") if name.strip()]


class NameModel:
    """Splits names into words and weighs the words. ``shares`` are word frequencies, as
    ``word_shares`` gives them; ``labelled`` are the words of labelled addresses."""

    def __init__(self, shares: dict[str, float], labelled: list[tuple[list[str], bool]]):
        least = 1 / KNOWN_WORDS
        known = shares | {word: max(shares.get(word, 0), least) for words, _ in labelled for word in words}
        self.costs = {word: -math.log(share) for word, share in known.items()}
        self.unknown = -math.log(least), math.log(PER_LETTER)
        seen = {label: Counter(word for words, unwanted in labelled if unwanted == label for word in words) for label in (True, False)}
        every = set(seen[True]) | set(seen[False])
        size = {label: seen[label].total() + SMOOTHING * len(every) for label in seen}
        self.weights = {w: math.log((seen[True][w] + SMOOTHING) / size[True]) - math.log((seen[False][w] + SMOOTHING) / size[False]) for w in every}

    def split(self, name: str) -> list[str]:
        """The most likely words of a name in small letters."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        base, letter = self.unknown
        for end in range(1, len(name) + 1):
            options = ((best[at][0] + self.costs.get(name[at:end], base + letter * (end - at)), at) for at in range(max(0, end - MAX_WORD), end))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            at = best[end][1]
            words.append(name[at:end])
            end = at
        return words[::-1]

    def log_odds(self, address: str) -> float:
        """Above 0 if the words of the address make it more likely unwanted than not. Words that
        no labelled address has don't count."""
        words = (word for run in re.findall("[a-z]+", address.lower()) for word in self.split(run))
        return math.log(UNWANTED / (1 - UNWANTED)) + sum(self.weights.get(word, 0.0) for word in words)


def judge(pages: DataFrame, model: NameModel, rules: Iterable[Rule] = (), url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict``:
    ``allow`` or ``block``, by the rule or else by the model. Input columns of these names are
    replaced. Null, empty and odd addresses without known words are allowed."""
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def unwanted(host: pd.Series, path: pd.Series) -> pd.Series:
        log_odds = lru_cache(100_000)(sent.value.log_odds)
        return pd.Series([log_odds(h) + log_odds(p) - log_odds("") > 0 for h, p in zip(host, path)], dtype=bool)

    host, path = host_and_path(F.col(url))
    rest = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")), host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("rule"))
    allowed = F.coalesce(F.col("rule.allow"), ~unwanted("host", "path"))
    return rest.withColumn("verdict", F.when(allowed, "allow").otherwise("block")).withColumn("rule", F.col("rule.rule"))
