"""Document operators over landed web pages ``(url, html, fetched_at)``.

HTML is handled with regular expressions in a fixed order (scripts, styles and comments
first, then tags, entities last), which suits machine-generated policy pages without a
per-row parser. Sentiment scoring explodes each page into tokens, joins a lexicon table
and applies the rule set of Hutto and Gilbert (ICWSM 2014): negation within three
tokens, degree boosters, capitalised emphasis, contrastive "but" and punctuation, then
normalises the summed valence as ``s / sqrt(s^2 + alpha)``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from html.entities import html5

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import broadcast_if_small, format_utc, let, safe_div

ANCHOR_HREF = r'(?i)<a\s[^>]*?href="([^"]*)"'
TITLE = r"(?is)<title[^>]*>(.*?)</title>"
ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)"
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# A character reference: decimal, hexadecimal or named.
REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"
# By the rules of HTML, numbers in this range mean characters of Windows-1252.
WINDOWS_1252 = range(0x80, 0xA0)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_links(pages: DataFrame, pattern: str = "monetarypolicy/fomcminutes") -> DataFrame:
    """Every ``<a ... href="X">`` whose X contains ``pattern``, in document order with its
    0-based position; X is kept when it starts with ``https``, otherwise it is prefixed
    with the scheme and host of the page's url. Repeated links stay."""
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR_HREF), 1)
    matched = F.filter(hrefs, lambda x: x.contains(pattern))
    rows = pages.select(F.col("url").alias("page_url"), F.posexplode(matched).alias("pos", "x"))
    origin = F.regexp_extract(F.col("page_url"), ORIGIN, 1)
    link = F.when(F.col("x").startswith("https"), F.col("x")).otherwise(F.concat(origin, F.col("x")))
    return rows.select("page_url", F.col("pos").cast("int").alias("pos"), link.alias("link"))


def title_of(html: str | Column) -> Column:
    """Text between the first ``<title>`` and the next ``</title>``, trimmed; empty if
    absent."""
    return F.trim(F.regexp_extract(_c(html), TITLE, 1))


def _reference_names() -> Column:
    """The characters of all named references, and of the numbers that HTML reads as
    Windows-1252."""
    names = {f"&{name}": value for name, value in html5.items() if name.endswith(";")}
    names |= {str(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in WINDOWS_1252}
    return F.from_json(F.lit(json.dumps(names)), "map<string,string>")


def _referred(ref: Column, names: Column) -> Column:
    """The character that a reference stands for; unknown names stay as they are, and numbers
    of no character give the replacement character."""
    hexadecimal = F.conv(F.regexp_extract(ref, "^&#[xX]([0-9A-Fa-f]+);", 1), 16, 10)
    number = F.when(ref.rlike("^&#[xX]"), hexadecimal).otherwise(F.regexp_extract(ref, "^&#([0-9]+);", 1)).try_cast("int")
    real = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    character = F.when(real, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")).otherwise("\ufffd")
    known = F.try_element_at(names, F.when(number.isNull(), ref).otherwise(number.cast("string")))
    return F.coalesce(known, F.when(number.isNull(), ref).otherwise(character))


def decode_entities(text: Column) -> Column:
    """The text with all its character references decoded, each once: ``&amp;lt;`` gives
    ``&lt;``. Each distinct reference of a text is looked up once."""
    names = _reference_names()

    def decoded(t: Column) -> Column:
        refs = F.regexp_extract_all(t, F.lit(REFERENCE), F.lit(0))
        distinct = F.array_distinct(refs)
        meaning = let(F.map_from_arrays(distinct, F.transform(distinct, lambda ref: _referred(ref, names))), lambda m: F.transform(refs, lambda ref: F.try_element_at(m, ref)))
        between = F.split(t, REFERENCE, -1)
        return F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("text"), meaning.alias("mark")), lambda x: F.array(x["text"], F.coalesce(x["mark"], F.lit(""))))), "")

    return let(text, lambda t: F.when(t.contains("&"), decoded(t)).otherwise(t))


def visible_text(html: str | Column) -> Column:
    """The whole text of a page, navigation included: scripts, styles and comments go
    first (they may hold tag-like text), then every tag; entities are decoded last and
    white space collapsed."""
    t = _c(html)
    t = F.regexp_replace(t, r"(?is)<script\b.*?</script\s*>", " ")
    t = F.regexp_replace(t, r"(?is)<style\b.*?</style\s*>", " ")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", " ")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    t = decode_entities(t)
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def words(text: str | Column) -> Column:
    t = F.regexp_replace(_c(text), r"(?U)^\s+|\s+$", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"(?U)\s+"))


def meeting_date(title: str | Column) -> tuple[Column, Column]:
    """``(date, year)`` from a title naming a month: its last three words and its last
    word, both text; NULL when no word holds a capitalised month name."""
    t = _c(title)
    w = words(t)
    named = t.rlike("(" + "|".join(MONTHS) + ")")
    n = F.size(w)
    last3 = F.slice(w, F.greatest(n - F.lit(2), F.lit(1)), 3)
    return (
        F.when(named, F.array_join(last3, " ")),
        F.when(named, F.element_at(w, -1)),
    )


def word_count(text: str | Column) -> Column:
    return F.regexp_count(_c(text), F.lit(r"(?U)\S+")).cast("bigint")


def page_text(pages: DataFrame) -> DataFrame:
    """``(url, title, text, fetched_at)`` of every page."""
    return pages.select("url", title_of("html").alias("title"), visible_text("html").alias("text"), "fetched_at")


def statistics_columns(session_time_zone: str, *, excerpt: int = 400) -> list[Column]:
    """Word count, leading excerpt and retrieval time to the minute (UTC) of a text row
    ``(text, fetched_at)``."""
    return [
        word_count("text").alias("word_count"),
        F.substring("text", 1, excerpt).alias("text_excerpt"),
        format_utc("fetched_at", "yyyy-MM-dd HH:mm", session_time_zone).alias("retrieved_on"),
    ]


def session_time_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def document_statistics(texts: DataFrame, *, excerpt: int = 400) -> DataFrame:
    """Word count, leading excerpt and retrieval time to the minute (UTC)."""
    return texts.select("url", *statistics_columns(session_time_zone(texts), excerpt=excerpt))


@dataclass(frozen=True)
class SentimentRules:
    """Weights of the lexicon rules; the defaults are those published with the method."""

    caps_increment: float = 0.733
    booster_damping: tuple[float, float, float] = (1.0, 0.95, 0.9)
    but_before: float = 0.5
    but_after: float = 1.5
    exclaim_weight: float = 0.292
    exclaim_max: int = 4
    question_weight: float = 0.18
    question_cap: float = 0.96
    alpha: float = 15.0
    window: int = 3


def tokens(texts: DataFrame, key: str = "url", text: str = "text", *, keep_empty: bool = False) -> DataFrame:
    """One row per whitespace token of every text, with its position, the raw token, its
    lower-cased form (punctuation stripped from the edges) and whether it is written in
    capitals. With ``keep_empty`` a text without tokens keeps one row of NULLs."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = texts.select(key, explode(words(text)).alias("pos", "raw"))
    word = F.regexp_replace(F.col("raw"), r"(?U)^[^\w']+|[^\w']+$", "")
    return rows.select(
        key,
        "pos",
        "raw",
        word.alias("word"),
        F.lower(word).alias("token"),
        ((word == F.upper(word)) & (word != F.lower(word))).alias("caps"),
    )


def lexicon_scores(
    texts: DataFrame, lexicon: DataFrame, *, key: str = "url", text: str = "text", rules: SentimentRules = SentimentRules()
) -> DataFrame:
    """Per text: ``compound`` in [-1, 1], shares ``pos``, ``neg`` and ``neu``, the summed
    valence and the token count. The lexicon holds ``(token, valence, kind)`` with kind
    ``valence``, ``booster`` (a signed increment) or ``negation`` (a scalar)."""
    lex = lexicon.select("token", "valence", "kind")
    # Every text keeps a row, so texts without tokens still get a (NULL) score.
    toks = tokens(texts, key, text, keep_empty=True).join(broadcast_if_small(lex), "token", "left")
    w = Window.partitionBy(key).orderBy("pos")
    whole = Window.partitionBy(key)
    n_caps = F.count_if("caps").over(whole)
    n_tok = F.count(F.col("raw")).over(whole)
    toks = toks.withColumn("_cap_diff", (n_caps > 0) & (n_caps < n_tok)).withColumn(
        "_but", F.min(F.when(F.col("token") == "but", F.col("pos"))).over(whole)
    )
    base = F.col("valence")
    sign = F.signum(base)
    emph = F.when(F.col("caps") & F.col("_cap_diff"), sign * F.lit(rules.caps_increment)).otherwise(F.lit(0.0))
    v = base + emph
    negate = F.lit(1.0)
    for i, damp in enumerate(rules.booster_damping[: rules.window], start=1):
        pk, pv, pc = F.lag("kind", i).over(w), F.lag("valence", i).over(w), F.lag("caps", i).over(w)
        inc = pv * F.when(base < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        inc = inc + F.when(pc & F.col("_cap_diff"), F.when(base > 0, rules.caps_increment).otherwise(-rules.caps_increment)).otherwise(0.0)
        v = v + F.when(pk == "booster", inc * F.lit(damp)).otherwise(F.lit(0.0))
        negate = negate * F.when(pk == "negation", pv).otherwise(F.lit(1.0))
    v = v * negate
    but = F.col("_but")
    v = (
        F.when(but.isNull(), v)
        .when(F.col("pos") < but, v * F.lit(rules.but_before))
        .when(F.col("pos") > but, v * F.lit(rules.but_after))
        .otherwise(v)
    )
    scored = toks.withColumn("s", F.when(F.col("kind") == "valence", v).otherwise(F.lit(0.0)))
    s = F.col("s")
    raw = F.col("raw")
    # Punctuation is never white space, so a text's marks are the sum of its tokens' marks
    # and are counted in the same aggregate, without a second pass over the texts.
    per_doc = scored.groupBy(key).agg(
        F.sum(F.when(raw.isNotNull(), s)).alias("valence_sum"),
        F.sum(F.when(s > 0, s + 1.0)).alias("_pos"),
        F.sum(F.when(s < 0, s - 1.0)).alias("_neg"),
        F.count_if((s == 0) & raw.isNotNull()).alias("_neu"),
        F.count(raw).alias("n_tokens"),
        F.coalesce(F.sum(F.regexp_count(raw, F.lit("!"))), F.lit(0)).alias("_ex_all"),
        F.coalesce(F.sum(F.regexp_count(raw, F.lit(r"\?"))), F.lit(0)).alias("_qm"),
    )
    out = per_doc.withColumn("_ex", F.least(F.col("_ex_all"), F.lit(rules.exclaim_max)))
    amp = F.col("_ex") * F.lit(rules.exclaim_weight) + F.when(
        F.col("_qm") > 1, F.when(F.col("_qm") <= 3, F.col("_qm") * F.lit(rules.question_weight)).otherwise(rules.question_cap)
    ).otherwise(0.0)
    out = out.withColumn("_amp", amp)
    total_s = F.col("valence_sum")
    adj = F.when(total_s > 0, total_s + F.col("_amp")).when(total_s < 0, total_s - F.col("_amp")).otherwise(total_s)
    compound = F.least(F.greatest(adj / F.sqrt(adj * adj + F.lit(rules.alpha)), F.lit(-1.0)), F.lit(1.0))
    pos_sum = F.coalesce(F.col("_pos"), F.lit(0.0))
    neg_sum = F.coalesce(F.col("_neg"), F.lit(0.0))
    pos_sum2 = F.when(pos_sum > F.abs(neg_sum), pos_sum + F.col("_amp")).otherwise(pos_sum)
    neg_sum2 = F.when(pos_sum < F.abs(neg_sum), neg_sum - F.col("_amp")).otherwise(neg_sum)
    total = pos_sum2 + F.abs(neg_sum2) + F.col("_neu")
    return out.select(
        key,
        F.when(F.col("n_tokens") > 0, compound).alias("compound"),
        F.abs(safe_div(pos_sum2, total)).alias("pos"),
        F.abs(safe_div(neg_sum2, total)).alias("neg"),
        F.abs(safe_div(F.col("_neu").cast("double"), total)).alias("neu"),
        "valence_sum",
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
    )


def policy_stance(compound: str | Column, *, dovish_above: float = 0.2, hawkish_below: float = -0.2) -> Column:
    """``dovish`` above the upper bound, ``hawkish`` below the lower, else ``neutral``;
    NULL stays NULL."""
    c = _c(compound)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c > dovish_above, "dovish")
        .when(c < hawkish_below, "hawkish")
        .otherwise("neutral")
    )
