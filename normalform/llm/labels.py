"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``bound`` labelled documents, picked by a hash of the id.

    Only ids and labels are sorted for the pick.  The sample holds at most
    ``bound`` small rows, so it is broadcast and only the texts in it are
    shuffled.  Rows without a label or id are left out.  Of several labels, or
    texts, of one id the smallest counts.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(bound)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
