"""Entity-resolution jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normalform.plans import identity
from normalform.plans.model import RentalTables
from normalform.session import scratch_dir
from normalform.sources.tables import read_table, write_together


def renter_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of renter records that share an email or a phone."""
    return identity.duplicate_pairs(read_table(spark, folder, "renters"))


def renter_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Renter records resolved into people, transitively."""
    return identity.identity_clusters(read_table(spark, folder, "renters"))


def renter_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One master record per person; the id map and the moved rentals are written with it."""
    merged = identity.merge_renters(read_table(spark, folder, "renters"), read_table(spark, folder, "rentals"))
    return write_together(spark, merged, scratch_dir(spark, "renter_merge"))["renters"]


def co_director_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of directors connected through co-directed movies."""
    t = RentalTables.from_folder(spark, folder, renters=False, rentals=False)
    return identity.director_groups(t.movie_directors_token)
