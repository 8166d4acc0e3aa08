"""The whole rental database, loaded from its raw files in one run.

Seven tables and the rental report are written side by side, their keys are
checked on the written rows, and only then are they published together.  Rows
that break a rule are written beside the table they were meant for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.operators.checks import ConstraintViolation, orphans
from normalform.plans import catalog, catalog_load, rentals
from normalform.session import ROWS_PER_PARTITION, partitions_at_least, reliable_checkpoint, scratch_dir
from normalform.sources.csv_files import export_csv
from normalform.sources.tables import committed_versions, read_committed, read_table, write_together

REPORT = "customer_view_rentals"
QUARANTINE = "quarantine_"  # precedes the name of the table that the rows were meant for
PRIMARY_KEYS = {**catalog_load.PRIMARY_KEYS, "customers": ["customer_id"], "rentals": ["rental_id"]}

# (table, column, table that it refers to)
FOREIGN_KEYS = [
    ("movie_genres", "movie_id", "movies"),
    ("movie_genres", "genre_id", "genres"),
    ("movie_directors", "movie_id", "movies"),
    ("movie_directors", "director_id", "directors"),
    ("rentals", "customer_id", "customers"),
    ("rentals", "movie_id", "movies"),
]


def check_references(tables: dict[str, DataFrame]) -> None:
    """Raise if a primary key repeats or is NULL, or a foreign key points at a missing row."""
    problems = [catalog_load.key_violations(tables, PRIMARY_KEYS)]
    for child, column, parent in FOREIGN_KEYS:
        missing = orphans(tables[child], tables[parent], [column])
        problems.append(missing.select(F.lit(child).alias("table_name"), F.lit(f"missing_{column}").alias("problem")))
    found = reduce(DataFrame.unionByName, problems).limit(1).collect()
    if found:
        raise ConstraintViolation(f"{found[0]['table_name']}: {found[0]['problem']}")


def load_database(spark: SparkSession, movie_file: DataFrame, renters: DataFrame, events: DataFrame,
                  out: str) -> DataFrame:
    """Load all tables as a new version ``out/v<N>`` and export the report as CSV beside them.

    Genres and directors keep the ids of the version before.  A run that fails
    leaves the last version in place; a run on the same input publishes the same
    rows again.  Returns per table the rows ``loaded`` and ``quarantined``.
    """
    rows = max(table.count() for table in (movie_file, renters, events))
    with partitions_at_least(spark, rows // ROWS_PER_PARTITION):
        written = _publish(spark, movie_file, renters, events, out)
    counts = []
    for name, rows in written.items():
        aside = name.startswith(QUARANTINE)
        n, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
        counts.append(rows.agg((none if aside else n).alias("loaded"), (n if aside else none).alias("quarantined"))
                      .select(F.lit(name.removeprefix(QUARANTINE)).alias("table_name"), "loaded", "quarantined"))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("loaded").alias("loaded"), F.sum("quarantined").alias("quarantined"))


def _publish(spark: SparkSession, movie_file: DataFrame, renters: DataFrame, events: DataFrame,
             out: str) -> dict[str, DataFrame]:
    """The tables of a new version, and the rows set aside for each, written and checked."""
    versions = committed_versions(spark, out, "v")
    before = read_committed(spark, f"{out}/v{versions[-1]}", ["genres", "directors"]) if versions else {}
    customers = rentals.renter_load(renters)
    movies = reliable_checkpoint(catalog.movie_entity(movie_file))
    genres = catalog.genre_dimension(movie_file, before.get("genres"))
    directors = catalog.director_dimension(movie_file, before.get("directors"))
    genre_pairs = catalog.genre_links(movie_file, genres)
    director_pairs = catalog.director_links(movie_file, directors)
    tables = {
        "customers": customers, "movies": movies, "genres": genres, "directors": directors,
        "movie_genres": genre_pairs.join(movies, "movie_id", "left_semi"),
        "movie_directors": director_pairs.join(movies, "movie_id", "left_semi"),
        "rentals": rentals.rental_load(events, customers, movies),
    }
    tables[REPORT] = rentals.rental_report(**tables)
    rejected = {
        "customers": rentals.rejected_renters(renters),
        "movies": catalog.rejected_rows(movie_file),
        "movie_genres": orphans(genre_pairs, movies, ["movie_id"]),
        "movie_directors": orphans(director_pairs, movies, ["movie_id"]),
        "rentals": rentals.rental_orphans(events, customers, movies),
    }

    def check_and_export(written: dict[str, DataFrame], folder: str) -> None:
        check_references(written)
        export_csv(written[REPORT], f"{folder}/{REPORT}_csv")

    return write_together(spark, {**tables, **{QUARANTINE + name: rows for name, rows in rejected.items()}},
                          f"{out}/v{versions[-1] + 1 if versions else 1}", before_commit=check_and_export)


def rental_database_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rental database from the raw catalog, renters and rentals."""
    return load_database(spark, *(read_table(spark, folder, name) for name in ("movie_file", "renters", "rentals")),
                         scratch_dir(spark, "rental_database"))
