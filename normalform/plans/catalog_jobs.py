"""Catalog and rental jobs over a folder of input tables.

Each function takes a session and the folder holding the input Parquet
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normalform.operators.checks import ConstraintViolation, duplicates
from normalform.operators.dependencies import dependencies
from normalform.operators.formats import odd_formats
from normalform.plans import catalog, deletions, rentals
from normalform.plans.model import RentalTables
from normalform.session import scratch_dir
from normalform.sources.tables import read_table, write_together


def check_keys_of(df: DataFrame, keys: list[str], name: str) -> None:
    """Raise if ``keys`` repeat or are NULL in ``df``."""
    null_key = " OR ".join(f"`{k}` IS NULL" for k in keys)
    if duplicates(df, keys).limit(1).count() or df.where(null_key).limit(1).count():
        raise ConstraintViolation(f"{name}: primary key repeated or NULL")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_file")


def movie_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog values that break the typed movie schema, with the rule broken."""
    return catalog.validation_failures(_catalog(spark, folder))


def movie_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The typed movies table, one row per movie id, written with its quarantine.

    Rows failing validation are quarantined with their reasons; the key is
    checked unique and not NULL before anything is written.
    """
    raw = _catalog(spark, folder)
    movies = catalog.movie_entity(raw)
    check_keys_of(movies, ["movie_id"], "movies")
    out = write_together(spark, {"movies": movies, "quarantine": catalog.validation_failures(raw)},
                         scratch_dir(spark, "movie_entity"))
    return out["movies"]


def director_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The directors dimension."""
    return catalog.director_dimension(_catalog(spark, folder))


def genre_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The genres dimension."""
    return catalog.genre_dimension(_catalog(spark, folder))


def movie_director_links(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-director bridge matching the whole director cell."""
    t = RentalTables.from_folder(spark, folder, renters=False, rentals=False)
    return t.movie_directors


def movie_director_links_token(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-director bridge linking every cleaned name in the cell."""
    t = RentalTables.from_folder(spark, folder, renters=False, rentals=False)
    return t.movie_directors_token


def movie_genre_links(spark: SparkSession, folder: str) -> DataFrame:
    """Movie-genre bridge."""
    t = RentalTables.from_folder(spark, folder, renters=False, rentals=False)
    return t.movie_genres


def movie_link_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows whose movie is not in the movies table."""
    t = RentalTables.from_folder(spark, folder, renters=False, rentals=False)
    return catalog.link_orphans(t.movie_genres, t.movie_directors, t.movies)


def movie_genre_1nf(spark: SparkSession, folder: str) -> DataFrame:
    """First normal form of the catalog on its genre lists."""
    return catalog.genre_first_normal_form(_catalog(spark, folder))


def movie_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids listed with conflicting content."""
    return catalog.id_conflicts(_catalog(spark, folder))


def movie_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, placeholder and distinct values and longest value per catalog column."""
    return catalog.column_profile(_catalog(spark, folder))


def renter_load(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table loaded from the renters, written with the quarantined rows and reasons."""
    renters = read_table(spark, folder, "renters")
    out = write_together(spark, {"customers": rentals.renter_load(renters),
                                 "quarantine": rentals.renter_violations(renters)},
                         scratch_dir(spark, "renter_load"))
    return out["customers"]


def renter_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Renter rows breaking the customers table's constraints."""
    return rentals.renter_violations(read_table(spark, folder, "renters"))


def rental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The rentals table with surrogate ids, written with the quarantined orphans."""
    t = RentalTables.from_folder(spark, folder)
    out = write_together(spark, {"rentals": t.rentals,
                                 "quarantine": rentals.rental_orphans(t.rental_events, t.customers, t.movies)},
                         scratch_dir(spark, "rental_load"))
    return out["rentals"]


def rental_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals whose renter or movie is missing."""
    t = RentalTables.from_folder(spark, folder)
    return rentals.rental_orphans(t.rental_events, t.customers, t.movies)


def rental_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report, directors matched on the whole cell."""
    return RentalTables.from_folder(spark, folder).report("whole")


def rental_report_token(spark: SparkSession, folder: str) -> DataFrame:
    """The rental report crediting every listed director."""
    return RentalTables.from_folder(spark, folder).report("token")


# Plots at least this similar (Jaccard over word sets) count as near copies.
NEAR_DUPLICATE_THRESHOLD = 0.9


def plot_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids whose full plots are nearly the same text."""
    from normalform.operators.similarity import similar_pairs

    pairs = similar_pairs(_catalog(spark, folder), "movie_id", "fullplot", NEAR_DUPLICATE_THRESHOLD)
    return pairs.select(pairs["a"].alias("movie_id_a"), pairs["b"].alias("movie_id_b"), "similarity")


def movie_file_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the raw catalog determine which others."""
    return dependencies(_catalog(spark, folder))


def odd_value_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Values of unusual format in the imported text files."""
    return odd_formats({name: read_table(spark, folder, name) for name in ("movie_file", "customer_file")})


def director_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of directors whose names are spelt nearly alike, with the number of their movies."""
    return catalog.name_variants(_catalog(spark, folder))


def delete_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What deleting each movie, genre, director and customer would take along, and what forbids it."""
    return deletions.delete_impact(RentalTables.from_folder(spark, folder))
