"""Loading the normalized catalog: the full 3NF job, incremental deliveries, retirement.

Outputs are written under a folder given by the caller.  Dimension ids are
stable: a load reads the dimensions already written and only numbers names
that are new, so loading the same delivery again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.operators.checks import ConstraintViolation
from normalform.operators.merge import cascade_delete
from normalform.plans import catalog
from normalform.plans.model import RentalTables
from normalform.session import scratch_dir
from normalform.sources.tables import committed_versions, read_committed, read_table, write_together

TABLES = ["movies", "genres", "directors", "movie_genres", "movie_directors"]

# Movies released before this year are retired by the clean-up job.
RETIRE_BEFORE_YEAR = 1930

# Catalog rows last updated before this text value form the first delivery.
FIRST_DELIVERY_BEFORE = "2015-01-01"


PRIMARY_KEYS = {"movies": ["movie_id"], "genres": ["genre_id"], "directors": ["director_id"],
                "movie_genres": ["movie_id", "genre_id"], "movie_directors": ["movie_id", "director_id"]}


def key_violations(tables: dict[str, DataFrame], keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    """(table_name, problem) for every repeated or NULL primary key, all tables in one job."""
    found = None
    for name, cols in keys.items():
        counted = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        null_key = F.lit(False)
        for c in cols:
            null_key = null_key | F.col(c).isNull()
        bad = counted.where(null_key | (F.col("__n") > 1)).select(
            F.lit(name).alias("table_name"),
            F.when(null_key, "null_key").otherwise("repeated_key").alias("problem"))
        found = bad if found is None else found.unionByName(bad)
    return found


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise if a primary key of the catalog tables repeats or is NULL."""
    bad = key_violations(tables).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"{bad[0]['table_name']}: {bad[0]['problem']}")


def normalize_catalog(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Stage, validate and decompose the catalog into 3NF tables under ``out``.

    Each run writes a new version folder ``out/v<N>``; dimensions of the
    latest committed version are reused so ids never change.  Bridge rows
    without a movie are quarantined.  Returns one row per outcome:
    the five written tables, ``rejected_rows`` and ``orphan_links``.
    """
    staged = raw.persist()
    versions = committed_versions(spark, out, "v")
    existing = None
    if versions:
        existing = read_committed(spark, f"{out}/v{versions[-1]}", ["genres", "directors"])
    genres = catalog.genre_dimension(staged, existing["genres"] if existing else None)
    directors = catalog.director_dimension(staged, existing["directors"] if existing else None)
    movies = catalog.movie_entity(staged)
    genre_pairs = catalog.genre_links(staged, genres)
    director_pairs = catalog.director_links(staged, directors, match="whole")
    orphans = catalog.link_orphans(genre_pairs, director_pairs, movies)
    movie_ids = movies.select("movie_id")
    tables = {
        "movies": movies,
        "genres": genres,
        "directors": directors,
        "movie_genres": genre_pairs.join(movie_ids, "movie_id", "left_semi"),
        "movie_directors": director_pairs.join(movie_ids, "movie_id", "left_semi"),
    }
    check_keys(tables)
    rejected = catalog.rejected_rows(staged)
    written = write_together(spark, {**tables, "rejected_rows": rejected, "orphan_links": orphans},
                             f"{out}/v{(versions[-1] if versions else 0) + 1}")
    staged.unpersist()
    counted = None
    for n in TABLES + ["rejected_rows", "orphan_links"]:
        c = written[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        counted = c if counted is None else counted.unionByName(c)
    return counted


def movie_catalog_3nf(spark: SparkSession, folder: str) -> DataFrame:
    """The full normalization job on the catalog, with outcome counts."""
    return normalize_catalog(spark, read_table(spark, folder, "movie_file"),
                             scratch_dir(spark, "movie_catalog_3nf"))


def load_dimensions(raw: DataFrame, existing: dict[str, DataFrame] | None) -> dict[str, DataFrame]:
    """Genre and director dimensions after loading ``raw`` on top of ``existing``."""
    return {
        "genres": catalog.genre_dimension(raw, existing["genres"] if existing else None),
        "directors": catalog.director_dimension(raw, existing["directors"] if existing else None),
    }


def incremental_dimensions(spark: SparkSession, deliveries: list[DataFrame], out: str) -> DataFrame:
    """Load catalog deliveries one after another, keeping dimension ids stable.

    Each delivery's dimensions are written as a new version; the result is
    (dimension, name, id) after the last delivery.
    """
    existing = None
    for i, delivery in enumerate(deliveries, start=1):
        dims = load_dimensions(delivery, existing)
        existing = write_together(spark, dims, f"{out}/v{i}")
    return (existing["genres"].select(F.lit("genre").alias("dimension"), "name",
                                      F.col("genre_id").alias("id"))
            .unionByName(existing["directors"].select(F.lit("director").alias("dimension"), "name",
                                                      F.col("director_id").alias("id"))))


def catalog_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions after an early delivery of the catalog and then the full catalog."""
    raw = read_table(spark, folder, "movie_file")
    first = raw.where(F.col("lastupdated").isNotNull()
                      & (F.col("lastupdated") < F.lit(FIRST_DELIVERY_BEFORE)))
    return incremental_dimensions(spark, [first, raw], scratch_dir(spark, "catalog_refresh"))


def retire_movies(tables: RentalTables, before_year: int = RETIRE_BEFORE_YEAR
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete movies older than ``before_year`` with their links unless rented.

    Returns (remaining movies, blocked movies with rental counts, remaining
    bridge rows as (link, movie_id, linked_id)).
    """
    movies = tables.movies
    targets = movies.where(F.col("year").isNotNull() & (F.col("year") < before_year)).select("movie_id")
    ids = movies.select("movie_id")
    genre_links = tables.movie_genres.join(ids, "movie_id", "left_semi")
    director_links = tables.movie_directors.join(ids, "movie_id", "left_semi")
    rented = tables.loaded_rentals.where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").cast("int").alias("movie_id"))
    deleted, blocked, rest = cascade_delete(
        targets, "movie_id", {"genre": genre_links, "director": director_links}, rented)
    remaining_movies = movies.join(deleted, "movie_id", "left_anti")
    links = (rest["genre"].select(F.lit("genre").alias("link"), "movie_id",
                                  F.col("genre_id").alias("linked_id"))
             .unionByName(rest["director"].select(F.lit("director").alias("link"), "movie_id",
                                                  F.col("director_id").alias("linked_id"))))
    return remaining_movies, blocked, links


def movie_delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows left after retiring old, unrented movies (tables written together)."""
    movies, blocked, links = retire_movies(RentalTables.from_folder(spark, folder))
    out = write_together(spark, {"movies": movies, "links": links, "blocked": blocked},
                         scratch_dir(spark, "movie_delete_cascade"))
    return out["links"]


def movie_delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Old movies that cannot be retired because rentals reference them."""
    _, blocked, _ = retire_movies(RentalTables.from_folder(spark, folder))
    return blocked.select("movie_id", "rentals")
