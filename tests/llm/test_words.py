"""Phrases, spelling variants and address filter against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import phrases, queries, spelling, url_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \t ", ".", "One", "ÄÖ Éa éa. ß, 漢字 🙂\x0bend", "a " * 3000, "...a b\r\nc d!a b", "\u00a0x\u00a0 y"]


def sentences(seed: int, words: list[str], size: int = 150) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(size))


def ranked_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            within = max((b for q, b in f.items() if len(p) == 2 and len(q) == 3 and p in (q[:2], q[1:]) and b >= least), default=0)
            if len(p) > 1 and a >= least and 100 * within < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("hot", [False, True])
def test_phrases_equal_brute_force(spark, monkeypatch, hot):
    if hot:  # every pair of this small sample counts as hot, and is spread over tasks
        monkeypatch.setattr(phrases, "HOT_SAMPLE", 1.0)
        monkeypatch.setattr(phrases, "HOT_SHARE", 10**9)
    vocabulary = ["The", "the", "of", "New", "york", "times", "é", "x_1"] + [f"w{i}" for i in range(12)]
    texts = ODD_TEXTS + [sentences(i, vocabulary) + " new York Times " * 3 for i in range(25)] * 2
    rows = [(("en", None, "de")[i % 3], text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "lang string, text string, window int").repartition(5)
    got = phrases.collocations(docs, min_count=5, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == ranked_phrases(rows, 5, 40)


def test_windows_of_many_parts_equal_brute_force(spark, monkeypatch):
    # All documents are looked at for frequent beginnings: some words are dealt by pairs, some pairs by triples.
    monkeypatch.setattr(phrases, "PART_BYTES", 4_000)
    monkeypatch.setattr(phrases, "HOT_SAMPLE", 1.0)
    vocabulary = ["the", "of"] * 12 + [f"w{i}" for i in range(40)]
    rows = [(("en", None)[i % 2], sentences(i, vocabulary)) for i in range(80)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=5, top=100).collect())) == ranked_phrases(rows, 5, 100)


def test_windows_are_not_sent_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HOT_SAMPLE", 0.0)
    docs = spark.createDataFrame([("en", sentences(i, [f"w{j}" for j in range(500)])) for i in range(60)], "lang string, text string").repartition(4)
    made, plain = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *args: made.append(plain(*args)) or made[-1])
    assert phrases.phrase_counts(docs).where("size = 0").first()["n"] == 60 * 150
    assert made and max(found.count() for found in made) <= 60


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 3_000_000_007, 5_000_000_029, 7_000_000_001
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    square, product = phrases._exact("a") * phrases._exact("a") * 1_000_000, phrases._exact("l") * phrases._exact("r")
    assert row.select(((square - square % product) / product).cast("long")).first()[0] == 1_000_000 * a * a // (l * r)


def test_spelling_forms_equal_brute_force(spark):
    draw = random.Random(3)
    stems = ["letter", "better", "banana", "éclair", "aaaaaa", "Ärzte"]
    words = [w[:i] + draw.choice(["", "a", "t", w[i]]) + w[i + draw.randint(0, 1) :] for w in stems for i in range(len(w)) for _ in range(4)]
    texts = ODD_TEXTS + [sentences(i, words + stems * 5) for i in range(20)]
    runs = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)))
    counts = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 2 * n else None
        want[w] = [form, n, len(others), counts.get(form)]
    roots = {}
    for w in want:
        roots[w] = w
        while want[roots[w]][0]:
            roots[w] = want[roots[w]][0]
    docs = spark.createDataFrame([(x, "a") for x in texts], "text string, word string").repartition(3)
    got = spelling.spelling_forms(spelling.word_counts(docs)).collect()
    assert sum(form is not None for form, *_ in want.values()) > 20
    assert sorted(map(tuple, got)) == sorted((w, f, roots[w], n, k, m) for w, (f, n, k, m) in want.items())


def test_addresses_follow_the_longest_rule(spark):
    urls = {
        "http://a.COM/x?q#f": ("a.com", "/x", "com/", "allow"), "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "http://blog.example.com/en/?": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "x://a.net/es/://b": ("a.net", "/es/://b", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"), "http://a.com?x/y": ("a.com", "", None, "allow"), "a.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old", i) for i, url in enumerate(urls)], "url string, Verdict string, rule_id int")
    found = url_filter.judge(pages, url_filter.NameModel({}, url_filter.labelled_names()), queries.URL_RULES)
    assert found.columns == ["url", "rule_id", "host", "path", "rule", "verdict"]
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()} == urls


def test_names_are_split_into_their_most_likely_words():
    shares = {"the": 0.05, "win": 1e-4, "winter": 1e-4, "garden": 1e-4, "ten": 1e-4, "den": 1e-5, "rapist": 1e-5, "therapist": 1e-4}
    model = url_filter.NameModel(shares, url_filter.labelled_names())
    for words in (["winter", "garden"], ["the", "winter"], ["therapist"], ["casino", "bonus"], []):
        assert model.split("".join(words)) == words


def test_unwanted_names_are_told_from_ordinary_ones():
    """Every fifth labelled address is held out of the training in turn."""
    labelled, right = url_filter.labelled_names(), 0
    for fold in range(5):
        model = url_filter.NameModel({}, [x for i, x in enumerate(labelled) if i % 5 != fold])
        right += sum((model.log_odds(" ".join(words)) > 0) == unwanted for i, (words, unwanted) in enumerate(labelled) if i % 5 == fold)
    assert right > 0.7 * len(labelled)


def test_word_shares_read_visible_words(spark):
    html = ["<p class='hidden'>Green <b>tea</b><script>var x='noise'</script> TEA</p>", None, ""]
    shares = url_filter.word_shares(spark.createDataFrame([(x,) for x in html], "html string"))
    assert shares == pytest.approx({"green": 1 / 3, "tea": 2 / 3})


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    pages = spark.createDataFrame([], "url string, html string")
    model = url_filter.NameModel(url_filter.word_shares(pages), url_filter.labelled_names())
    for found in (phrases.collocations(docs), spelling.spelling_forms(spelling.word_counts(docs)), url_filter.judge(pages, model)):
        assert found.count() == 0
