"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
and read again as the next one's ``docs``; ``folder`` holds the other tables,
such as the quality labels.  All stages but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import line_rules, minhash, mixing, packing, quality
from loadwright.llm.jobs import SOURCE_WEIGHTS
from loadwright.llm.storage import Workspace, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    model = quality.train_on(docs, table(spark, folder, "labels"), F.lit(True))
    scored = quality.score_documents(docs, model, docs.columns).where("score >= 0.5")
    return scored.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))


def apply_line_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules, and lines that a source repeats everywhere."""
    cleaned = line_rules.clean_documents(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source to its target weight; a document may be taken up to three times."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one row per piece."""
    return packing.pack_documents(docs, ["doc_id"]).select("row.doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", apply_line_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    space = Workspace(spark, "corpus")
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = space.keep(stage(spark, docs, folder))
    return docs
