"""The text operators applied to whole tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import bpe, exact_dedup, mixing, near_duplicates, ngram_model, page_text, personal_data, quality, toxicity, url_filters, vector_search
from tablesync.tables import read_table

#: The vocabulary that training uses, in the folder named by TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that show whether two runs, or two
    tokenizers, agree on a corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary_path()), vocabulary_path())
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the newest document with the same text: the one that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"), keep="largest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the corpus. The model learns from six of
    seven documents, so the others show how well it does on texts that it hasn't seen."""
    held_out = _held_out(7, 2)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and how many it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


#: Which sites the crawl may use: a host with all its subdomains, then the start of the path.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages of the crawl the URL rules allow, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filters.judge_urls(read_table(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, and its length."""
    texts = page_text.main_texts(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


#: From this score on a document counts as toxic.
TOXIC = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is. A quarter of the documents is kept from training, to judge by."""
    held_out = _held_out(4, 2)
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _judged(toxicity.score(docs, model), held_out, TOXIC)


def _judged(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


#: From this score on a document counts as good.
GOOD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is. A fifth of the documents is kept from training, to judge by."""
    held_out = _held_out(5, 0)
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _judged(quality.score(docs, model), held_out, GOOD)


#: The share of tokens that each language should have in training.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix with the wanted shares of languages."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mixing_rates(docs, docs, "lang", LANGUAGE_TARGETS)


#: How much of the exact search's reach is used: all of it, so that no neighbour is missed.
SEARCH_FACTOR = 1.0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20, factor=SEARCH_FACTOR)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: how much of each kind the rules confirm, a digest of those
    spans, and all spans with those that only the trained trees find."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    confirmed = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(number(k) for k in personal_data.KINDS), F.sha2(listed(confirmed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
