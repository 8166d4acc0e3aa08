"""Entity resolution: renter records of the same person, and director groups.

Two renters match when their email keys (surrounding white space removed,
lower-cased, holding '@') or their phone numbers are equal.  Matching pairs are listed
directly; clusters follow matches transitively through connected
components over star edges, never through all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.operators.graph import component_sizes, connected_components, star_edges
from normalform.plans.rentals import distinct_rentals


def match_keys(renters: DataFrame) -> DataFrame:
    """(customer_id, kind, key) for every usable email and phone key."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    emails = renters.select("customer_id", F.lit("email").alias("kind"),
                            F.when(email.contains("@"), email).alias("key"))
    phones = renters.select("customer_id", F.lit("phone").alias("kind"), F.col("phone").alias("key"))
    return emails.unionByName(phones).where(F.col("key").isNotNull())


def duplicate_pairs(renters: DataFrame) -> DataFrame:
    """Pairs (a < b) of renters sharing an email key or a phone; reason email/phone/both."""
    k = match_keys(renters)
    a = k.select(F.col("customer_id").alias("customer_id_a"), "kind", "key")
    b = k.select(F.col("customer_id").alias("customer_id_b"), "kind", "key")
    pairs = a.join(b, ["kind", "key"]).where(F.col("customer_id_a") < F.col("customer_id_b"))
    per = pairs.groupBy("customer_id_a", "customer_id_b").agg(F.collect_set("kind").alias("kinds"))
    reason = F.when(F.size("kinds") == 2, "both").otherwise(F.col("kinds")[0])
    return per.select("customer_id_a", "customer_id_b", reason.alias("reason"))


def identity_clusters(renters: DataFrame) -> DataFrame:
    """Renters in clusters of two or more: (customer_id, cluster_id, cluster_size)."""
    k = match_keys(renters).withColumn("group", F.concat_ws(":", "kind", "key"))
    comps = component_sizes(connected_components(star_edges(k, "group", "customer_id")))
    return comps.select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
                        F.col("size").alias("cluster_size"))


def merge_renters(renters: DataFrame, rentals: DataFrame) -> dict[str, DataFrame]:
    """One master record per person, and the rentals moved to it.

    Returns ``renters`` (per person the smallest id, the number of records and
    rentals, and for each value the one of the smallest id that has it),
    ``renter_ids`` (old and new id of every renter) and ``rentals`` (with the
    person's id; rentals of unknown renters unchanged).
    """
    clusters = identity_clusters(renters).select("customer_id", "cluster_id")
    ids = renters.select("customer_id").join(clusters, "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("person_id"))
    events = distinct_rentals(rentals)
    # Rentals are counted per renter before the join, so a busy renter is one row there.
    counts = (events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).join(ids, "customer_id")
              .groupBy("person_id").agg(F.sum("n").alias("rentals")))
    values = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c)
              for c in ("customer_name", "gender", "age", "phone", "email")]
    people = (renters.join(ids, "customer_id").groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("records"), *values).join(counts, "person_id", "left")
              .withColumn("rentals", F.coalesce("rentals", F.lit(0).cast("bigint")))
              .withColumnRenamed("person_id", "customer_id"))
    moved = events.join(ids, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("person_id", "customer_id")).select(*events.columns)
    return {"renters": people, "renter_ids": ids, "rentals": moved}


def director_groups(links: DataFrame) -> DataFrame:
    """Directors connected through co-directed movies: (director_id, group_id, group_size)."""
    comps = component_sizes(connected_components(star_edges(links, "movie_id", "director_id")))
    return comps.select(F.col("node").alias("director_id"), F.col("component").alias("group_id"),
                        F.col("size").alias("group_size"))
