"""HTML text, links, meeting dates and lexicon sentiment.

The sentiment jobs are checked against a plain-Python scorer of the same rules, run page
by page over the texts the job itself extracted; the HTML snippets and sentences below
are made up for the tests.
"""

from __future__ import annotations

import html
import math
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from marketlens.operators import documents as D
from marketlens.plans import documents as P

RULES = D.SentimentRules()


def _score(text: str, lexicon: dict[str, tuple[float, str]], r: D.SentimentRules = RULES) -> dict:
    stripped = text.strip()
    raw = re.split(r"\s+", stripped) if stripped else []
    toks = []
    for w in raw:
        word = re.sub(r"^[^\w']+|[^\w']+$", "", w)
        toks.append((word.lower(), word == word.upper() and word != word.lower()))
    n = len(toks)
    n_caps = sum(1 for _, c in toks if c)
    cap_diff = 0 < n_caps < n
    but = next((i for i, (t, _) in enumerate(toks) if t == "but"), None)
    scores = []
    for i, (tok, caps) in enumerate(toks):
        val, kind = lexicon.get(tok, (None, None))
        if kind != "valence":
            scores.append(0.0)
            continue
        v = val + (math.copysign(r.caps_increment, val) if caps and cap_diff and val != 0 else 0.0)
        negate = 1.0
        for k, damp in enumerate(r.booster_damping[: r.window], start=1):
            if i - k < 0:
                break
            ptok, pcaps = toks[i - k]
            pv, pk = lexicon.get(ptok, (None, None))
            if pk == "booster":
                inc = pv * (-1.0 if val < 0 else 1.0)
                if pcaps and cap_diff:
                    inc += r.caps_increment if val > 0 else -r.caps_increment
                v += inc * damp
            if pk == "negation":
                negate *= pv
        v *= negate
        if but is not None and i < but:
            v *= r.but_before
        elif but is not None and i > but:
            v *= r.but_after
        scores.append(v)
    if n == 0:
        return {"compound": None, "n_tokens": 0}
    s = sum(scores)
    ex = min(text.count("!"), r.exclaim_max)
    qm = text.count("?")
    amp = ex * r.exclaim_weight + ((qm * r.question_weight if qm <= 3 else r.question_cap) if qm > 1 else 0.0)
    adj = s + amp if s > 0 else (s - amp if s < 0 else s)
    compound = max(-1.0, min(1.0, adj / math.sqrt(adj * adj + r.alpha)))
    pos = sum(x + 1 for x in scores if x > 0)
    neg = sum(x - 1 for x in scores if x < 0)
    neu = sum(1 for x in scores if x == 0)
    if pos > abs(neg):
        pos += amp
    elif pos < abs(neg):
        neg -= amp
    total = pos + abs(neg) + neu
    return {
        "compound": compound,
        "pos": abs(pos / total) if total else None,
        "neg": abs(neg / total) if total else None,
        "neu": abs(neu / total) if total else None,
        "n_tokens": n,
    }


LEXICON = {
    "good": (1.9, "valence"),
    "strong": (2.3, "valence"),
    "weak": (-2.1, "valence"),
    "bad": (-2.5, "valence"),
    "very": (0.293, "booster"),
    "slightly": (-0.293, "booster"),
    "not": (-0.74, "negation"),
    "but": (0.0, "other"),
}


def _lexicon_df(spark, lexicon=LEXICON):
    return spark.createDataFrame([(t, v, k) for t, (v, k) in lexicon.items()], "token STRING, valence DOUBLE, kind STRING")


SENTENCES = [
    "Growth is good.",
    "Growth is not good.",
    "Growth is very good!",
    "Growth is VERY GOOD and hiring is weak",
    "Growth was strong but inflation is bad?? Really??",
    "Nothing here carries a score",
    "Slightly weak, not very bad; good!!!!! but weak",
    "",
]


def test_rules_on_made_up_sentences(spark):
    texts = spark.createDataFrame([(str(i), s) for i, s in enumerate(SENTENCES)], "url STRING, text STRING")
    got = {r["url"]: r for r in D.lexicon_scores(texts, _lexicon_df(spark)).collect()}
    for i, s in enumerate(SENTENCES):
        want = _score(s, LEXICON)
        row = got[str(i)]
        assert row["n_tokens"] == want["n_tokens"]
        if want["compound"] is None:
            assert row["compound"] is None
            continue
        for f in ("compound", "pos", "neg", "neu"):
            assert row[f] == pytest.approx(want[f], abs=1e-9), (s, f)
    c = {i: got[str(i)]["compound"] for i in range(len(SENTENCES) - 1)}
    assert c[0] > 0 > c[1]
    assert c[2] > c[0]
    assert c[5] == 0.0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lexicon_sentiment_matches_plain_scorer_on_landed_pages(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lexicon = {r["token"]: (r["valence"], r["kind"]) for r in spark.read.parquet(f"{folder}/sentiment_lexicon.parquet").collect()}
    texts = {
        r["url"]: r["text"]
        for r in P.extract_page_text(spark, folder).collect()
        if P.MINUTES_PATTERN in r["url"]
    }
    got = {r["url"]: r for r in P.lexicon_sentiment(spark, folder).collect()}
    assert set(got) == set(texts)
    for url, text in texts.items():
        want = _score(text, lexicon)
        assert got[url]["n_tokens"] == want["n_tokens"]
        for f in ("compound", "pos", "neg", "neu"):
            assert got[url][f] == pytest.approx(want[f], abs=1e-9), (url, f)
    stance = {r["url"]: r["stance"] for r in P.policy_stance(spark, folder).collect()}
    for url, row in got.items():
        c = row["compound"]
        assert stance[url] == (None if c is None else "dovish" if c > 0.2 else "hawkish" if c < -0.2 else "neutral")


HTML = (
    "<html><head><TITLE> Minutes of the Committee March 15-16, 2022 </TITLE>"
    "<script>var s = '</p><b>';</script><style>p {color: red}</style></head>"
    "<body><!-- <p>hidden</p> --><nav>Home</nav><P>Rates &amp; growth</P><p>Inflation &lt;2%&nbsp;now"
    '<a href="/monetarypolicy/fomcminutes20220316.htm">Minutes</a>'
    '<A HREF="https://www.example.org/monetarypolicy/fomcminutes20220504.htm">May</A>'
    '<a class="x" href="/other/page.htm">Other</a>'
    '<a href="/monetarypolicy/fomcminutes20220316.htm">Again</a>'
    "</body></html>"
)


def test_visible_text_title_and_links(spark):
    pages = spark.createDataFrame(
        [("https://www.example.org/monetarypolicy/minutes-index-1.htm", HTML)], "url STRING, html STRING"
    )
    row = pages.select(D.title_of("html").alias("title"), D.visible_text("html").alias("text")).collect()[0]
    assert row["title"] == "Minutes of the Committee March 15-16, 2022"
    assert row["text"] == (
        "Minutes of the Committee March 15-16, 2022 Home Rates & growth Inflation <2% now Minutes May Other Again"
    )
    links = [(r["pos"], r["link"]) for r in D.extract_links(pages).orderBy("pos").collect()]
    assert links == [
        (0, "https://www.example.org/monetarypolicy/fomcminutes20220316.htm"),
        (1, "https://www.example.org/monetarypolicy/fomcminutes20220504.htm"),
        (2, "https://www.example.org/monetarypolicy/fomcminutes20220316.htm"),
    ]


def test_meeting_date_from_titles(spark):
    titles = spark.createDataFrame(
        [("Minutes of the Committee March 15-16, 2022",), ("Press release",), ("",)], "title STRING"
    )
    date, year = D.meeting_date("title")
    got = [(r["d"], r["y"]) for r in titles.select(date.alias("d"), year.alias("y")).collect()]
    assert got == [("March 15-16, 2022", "2022"), (None, None), (None, None)]


def test_document_statistics_match_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["url"]: r["text"] for r in P.extract_page_text(spark, folder).collect()}
    for r in P.document_statistics(spark, folder).collect():
        assert r["word_count"] == len(texts[r["url"]].split())
        assert r["text_excerpt"] == texts[r["url"]][:400]
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", r["retrieved_on"])


def test_document_sentiment_follows_every_index_link(spark, data_root):
    folder = f"{data_root}/sf0.01"
    links = P.extract_links(spark, folder).filter("page_url like '%minutes-index%'")
    out = P.document_sentiment(spark, folder)
    assert out.count() == links.count()
    landed = {r["url"] for r in spark.read.parquet(f"{folder}/policy_pages.parquet").select("url").collect()}
    scores = {r["url"]: r["compound"] for r in P.lexicon_sentiment(spark, folder).collect()}
    for r in out.collect():
        if r["url"] in landed:
            assert r["word_count"] is not None and r["compound"] == pytest.approx(scores[r["url"]])
        else:
            assert r["word_count"] is None and r["compound"] is None and r["regime"] is None


class _TextOf(HTMLParser):
    """Visible text by the standard library's parser: all data outside scripts and
    styles, with character references decoded and tags read as spaces."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")
        self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.hidden:
            self.hidden -= 1
        self.parts.append(" ")

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_text_matches_an_html_parser(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    pages = {r["url"]: r["html"] for r in spark.read.parquet(f"{tables}/policy_pages.parquet").collect()}
    got = {r["url"]: r["text"] for r in P.extract_page_text(spark, tables).collect()}
    assert set(got) == set(pages)
    for url, html in pages.items():
        parser = _TextOf()
        parser.feed(html)
        parser.close()
        assert got[url].split() == "".join(parser.parts).split(), url


def test_references_are_decoded_like_the_standard_library_does(spark):
    texts = [
        "a &eacute; b", "&amp;lt; &#8211;&#x2014;&#X1F600;", "&#150;&#0;&#55296;&#9999999;&bogus; & x &", "&amp;eacute; &eacute;", "none", "", None,
        "&nbsp;&lt;b&gt;", "&NotEqualTilde;&#38;lt;&lt;", "&#233;&#xe9;&#xE9;" * 50,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", D.decode_entities(F.col("t")).alias("got")).collect()
    assert [r["got"] for r in rows] == [r["t"] if r["t"] is None else html.unescape(r["t"]) for r in rows]
