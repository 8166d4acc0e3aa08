"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed sequences.  Every
stage's result is written before the next reads it, so a lost executor costs
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normalform.llm import mixing, near_duplicates, packing, quality_classifier, secrets
from normalform.session import configure, scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    configure(spark)
    return quality_classifier.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    configure(spark)
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets inside the texts."""
    configure(spark)
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for; the rows are the pieces taken."""
    configure(spark)
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences."""
    configure(spark)
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
