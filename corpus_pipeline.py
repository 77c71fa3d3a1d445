"""A training corpus from raw documents: toxic documents go, then exact and near duplicates, the rest
is mixed to the wanted languages and encoded into tokens.

Each stage takes the documents that the one before left, and the folder of the input tables. Between
stages the documents are written to the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import bpe, exact_dedup, mixing, near_duplicates, toxicity
from tablesync.llm.queries import LANGUAGE_TARGETS, TOXIC, vocabulary_path
from tablesync.staging import stage
from tablesync.tables import read_table
from tablesync.workspace import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, doesn't reject. It judges texts, so
    rows go by their text, whatever their identifier."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    rows = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    rejected = toxicity.score(rows, model, "_digest").where(F.col("score") >= TOXIC).select("_digest").distinct()
    rejected = stage(rejected, new_run_dir(spark, "rejected"))
    return rows.join(rejected, "_digest", "left_anti").select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The newest document of each text."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of languages with too few tokens repeated until the shares are right."""
    return mixing.mix(docs, mixing.mixing_rates(docs, docs, "lang", LANGUAGE_TARGETS, keep_all=True))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens instead of their texts."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_languages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, function) in enumerate(STAGES, 1):
        docs = stage(function(spark, docs, data_dir), f"{folder}/{number}")
    return docs
