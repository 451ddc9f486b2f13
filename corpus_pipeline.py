"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. `run` writes
every stage's result to the checkpoint folder and reads it back for the next one, so a lost
executor or a stopped run costs one stage at most. All stages but the last return the columns
of the documents table, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid.llm import language, mixing, near_duplicates, queries, toxicity
from stormgrid.llm.texts import without_ids
from stormgrid.session import materialize

TOXIC_SCORE = 0.3
ALIKE_PERCENT = 80  # word shingles that two documents share as near-duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every document with the language found in its text.

    Documents without any letter go, null and empty texts among them. Repeated rows are labelled alike.
    """
    found = language.identify_language(docs, language.language_samples(docs))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the limit.

    Without labels of both kinds there is nothing to tell them apart by: if all are clean, or there
    are none, every document stays. Repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scores.filter(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts without words resemble nothing and stay. Rows that repeat an id stay or go together.
    """
    found = near_duplicates.near_duplicates(docs, ALIKE_PERCENT)
    dropped = found.groupBy("doc_id").agg(F.max(F.expr("doc_id = component_id")).alias("kept")).filter("not kept").select("doc_id")
    return without_ids(docs.filter("doc_id is not null"), materialize(dropped, "near-duplicates"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Nine tenths of the words, by target weights; no document is used twice.

    A null language or source is a group of its own. Rows that repeat an id stay or go together.
    """
    mixed = mixing.mix_sources(docs, queries.mixing_levels(), budget_share=0.9, weights=queries.FORM_WEIGHTS, max_epochs=1)
    return mixed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in sequences of 4,096 tokens; a null text is packed as an empty one."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
