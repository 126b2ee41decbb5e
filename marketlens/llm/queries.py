"""Jobs over a folder of tables, one per corpus operator: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import backoff_lm, bpe, chat, mixing, pairwise_quality, phrases, pivot_index, quality_rules, secrets, simhash, spelling, token_counts, url_filter


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language and the verdict of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = quality_rules.document_measures(docs, quality_rules.language_references(docs))
    distances = [c for c in found.columns if c.endswith("_distance")]
    return found.select(*(c for c in found.columns if c not in distances), *distances)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each form every document has, and where all secrets are."""
    docs = _table(spark, tables_dir, "documents")
    model = secrets.train(secrets.random_strings(spark).union(secrets.ordinary_strings(docs)))
    found = secrets.find_secrets(docs.select("doc_id", "text"), model)
    forms = F.filter("spans", lambda s: s["kind"] != "random")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    *counts, n_random = map(number, secrets.KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(forms), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), n_random)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources mixed to weights that lift the small ones, each row with its copy number."""
    return mixing.mix(_table(spark, tables_dir, "documents"), copy="copy")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    vocabulary = bpe.read_vocabulary()
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text (conv_id, turn, role, text) and read them back:
    number and digest of their turns, and length and digest of what the loss covers."""
    found = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    read = found.select("conv_id", chat.formatted_text(F.col("segments")).alias("formatted"), chat.learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", chat.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return pivot_index.near_vectors(_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document. A third of the documents, chosen by their
    ids, is held out: their labels are never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = pairwise_quality.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return pairwise_quality.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predictability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable every document is to a word model of all documents."""
    return backoff_lm.score_documents(backoff_lm.with_file_blocks(_table(spark, tables_dir, "documents").select("doc_id", "text")), "block")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.section_token_counts(_table(spark, tables_dir, "documents"), token_counts.read_ranks())


def word_forms(docs: DataFrame) -> DataFrame:
    """Usual spelling of every word that occurs a few times in the texts of ``docs``."""
    return spelling.spelling_forms(spelling.word_counts(docs))


def phrases_of_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together most exclusively."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


# Pages in English of one site are wanted, and none in Spanish or French of one domain.
URL_RULES = (
    url_filter.Rule("com", "/", True),
    url_filter.Rule("example.com", "/en/", False),
    url_filter.Rule("www.example.com", "/en/", True),
    url_filter.Rule("net", "/es/", False),
    url_filter.Rule("net", "/fr/", False),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    pages = _table(spark, tables_dir, "pages")
    model = url_filter.NameModel(url_filter.word_shares(pages), url_filter.labelled_names())
    return url_filter.judge(pages.select("page_id", "url"), model, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
