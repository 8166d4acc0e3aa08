"""The operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normalform.llm import (
    collocations,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    token_files,
)
from normalform.sources.tables import read_table


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secrets_per_document(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_classifier.document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as compressed token files, read back."""
    return token_files.token_file_round_trip(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix with target weights takes."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every part of every document lies in the packed training sequences."""
    return packing.packing_report(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_per_document(read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned rules."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that earlier documents already hold in longer passages."""
    return repeated_passages.kept_words(read_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
