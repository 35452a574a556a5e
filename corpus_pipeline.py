"""Turns the ``documents`` table into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept, and
returns a DataFrame; ``run`` writes each result to the shared folder and reads it back.  All
but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import language, packing, quality, secret_scan, shingle_join
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and set lang to what the text is written in.

    Without any labelled text nothing is learned, so only texts without letters go.
    """
    model = language.LanguageModel.fit(language.sample_texts(docs))
    found = language.identify(docs.select(*COLUMNS), model)
    if not model.languages:
        return found.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for junk."""
    scored = quality.score_documents(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    good = scored.where(F.col("quality") >= quality.LEAST_QUALITY).select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id."""
    found = shingle_join.near_duplicate_components(docs)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    clean = secret_scan.redact(docs.select(*COLUMNS, F.col("text").alias("_before")), secret_scan.train_pair_ratios(docs))
    return clean.withColumn("n_chars", F.when(F.col("text") != F.col("_before"), F.length("text").cast("long"))
                            .otherwise(F.col("n_chars"))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the placed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_and_read(spark, stage(spark, docs, sf_dir), fresh_dir(spark, name))
    return docs
