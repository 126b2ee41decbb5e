"""Jobs over landed policy pages: links, text, meeting dates, statistics and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import documents as D
from marketlens.sources.tables import read_table

MINUTES_PATTERN = "monetarypolicy/fomcminutes"
INDEX_PATTERN = "minutes-index"
SENTIMENT_SOURCE = "marketlens_lexicon"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_pages")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def extract_links(spark: SparkSession, tables_dir: str, pattern: str = MINUTES_PATTERN) -> DataFrame:
    """Minutes links of every landed page, made absolute, one row per anchor."""
    return D.extract_links(_pages(spark, tables_dir), pattern)


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and whole visible text of every landed page."""
    return D.page_text(_pages(spark, tables_dir)).select("url", "title", "text")


def meeting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting date and year from each page title that names a month."""
    pages = _pages(spark, tables_dir).select("url", D.title_of("html").alias("title"))
    date, year = D.meeting_date("title")
    return pages.select("url", "title", date.alias("date"), year.alias("year"))


def document_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count, 400-character excerpt and retrieval minute of every page."""
    return D.document_statistics(D.page_text(_pages(spark, tables_dir)))


def _minutes(spark: SparkSession, tables_dir: str, pattern: str) -> DataFrame:
    return D.page_text(_pages(spark, tables_dir).filter(F.col("url").contains(pattern)))


def lexicon_sentiment(spark: SparkSession, tables_dir: str, pattern: str = MINUTES_PATTERN) -> DataFrame:
    """Lexicon scores of every landed minutes page."""
    return D.lexicon_scores(_minutes(spark, tables_dir, pattern), _lexicon(spark, tables_dir))


def policy_stance(spark: SparkSession, tables_dir: str, pattern: str = MINUTES_PATTERN) -> DataFrame:
    """Dovish, hawkish or neutral stance of every scored minutes page."""
    scores = D.lexicon_scores(_minutes(spark, tables_dir, pattern), _lexicon(spark, tables_dir))
    return scores.select("url", "compound", D.policy_stance("compound").alias("stance"))


def document_sentiment(
    spark: SparkSession, tables_dir: str, pattern: str = MINUTES_PATTERN, index_pattern: str = INDEX_PATTERN
) -> DataFrame:
    """From index pages, every minutes link with the title, meeting date, statistics,
    sentiment and stance of the page it points to; a link whose page was never landed
    keeps its row with NULL fields."""
    pages = _pages(spark, tables_dir)
    links = D.extract_links(pages.filter(F.col("url").contains(index_pattern)), pattern)
    linked = pages.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    texts = D.page_text(linked)
    date, year = D.meeting_date("title")
    # Title, meeting date and statistics all come from one projection of the texts.
    described = texts.select(
        "url", "title", date.alias("date"), year.alias("year"), *D.statistics_columns(D.session_time_zone(texts))
    )
    scores = D.lexicon_scores(texts, _lexicon(spark, tables_dir))
    per_page = described.join(scores.withColumnRenamed("pos", "pos_share"), "url", "left")
    out = links.join(per_page, links["link"] == per_page["url"], "left")
    return out.select(
        "page_url",
        "pos",
        F.col("link").alias("url"),
        "title",
        "date",
        "year",
        "word_count",
        F.lit(SENTIMENT_SOURCE).alias("sentiment_source"),
        "text_excerpt",
        "retrieved_on",
        "neg",
        "neu",
        "pos_share",
        "compound",
        D.policy_stance("compound").alias("regime"),
    )
