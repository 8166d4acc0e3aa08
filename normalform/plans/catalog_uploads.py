"""Uploaded movie files added to the normalized catalog.

A movie file is an upload with exactly the columns in ``MOVIE_FILE_HEADER``, in
any order, and no malformed record.  Its movies, names and links are appended to
the tables that :func:`normalform.plans.catalog_load.normalize_catalog` wrote;
what is already there keeps its content and its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.plans import catalog
from normalform.plans.catalog_load import TABLES, check_keys, normalize_catalog
from normalform.session import reliable_checkpoint, scratch_dir
from normalform.sources import uploads as up
from normalform.sources.tables import committed_versions, read_committed, read_table, write_together

MOVIE_FILE_HEADER = ["movie_id", "title", "year", "genre", "director", "plot"]


def movie_file_rows(recs: DataFrame) -> DataFrame:
    """The records of all uploaded movie files: upload_id and the catalog's columns.

    Values go by header name; columns that the files lack are NULL.
    """
    files = (recs.where("record_no = 1 AND NOT unterminated").select("upload_id", F.col("fields").alias("header"))
             .where(F.array_sort("header") == F.array(*map(F.lit, sorted(MOVIE_FILE_HEADER))))
             .join(up.bad_records(recs), "upload_id", "left_anti"))
    body = recs.where("record_no > 1").join(files, "upload_id")

    def value(column: str):
        if column not in MOVIE_FILE_HEADER:
            return F.lit(None).cast("string").alias(column)
        return F.get("fields", (F.array_position("header", F.lit(column)) - 1).cast("int")).alias(column)

    return body.select("upload_id", *map(value, catalog.CATALOG_COLUMNS))


def add_movie_files(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Append the movies of uploaded files to the catalog under ``out``, as its next version.

    ``rows`` come from :func:`movie_file_rows`.  A movie id that the catalog
    has keeps its movie; among the uploads the smallest ``upload_id`` wins.
    Invalid records and links without a movie join the catalog's quarantine, and
    links that waited there for a movie are released once it arrives.  Adding
    the same files again adds nothing.  Returns one row per added movie with the
    names of its genres and directors.
    """
    versions = committed_versions(spark, out, "v")
    before = read_committed(spark, f"{out}/v{versions[-1]}", [*TABLES, "rejected_rows", "orphan_links"])
    rows = reliable_checkpoint(rows)
    raw = rows.drop("upload_id")
    added = reliable_checkpoint(catalog.movie_entity(rows, prefer=("upload_id",))
                                .join(before["movies"], "movie_id", "left_anti"))
    movies = before["movies"].unionByName(added.drop("upload_id"))
    genres = catalog.genre_dimension(raw, before["genres"])
    directors = catalog.director_dimension(raw, before["directors"])

    def links(link: str, new: DataFrame) -> DataFrame:
        waiting = before["orphan_links"].where(F.col("link") == link).select(
            "movie_id", F.col("linked_id").alias(f"{link}_id"))
        return before[f"movie_{link}s"].unionByName(waiting).unionByName(new).distinct()

    genre_pairs = links("genre", catalog.genre_links(raw, genres))
    director_pairs = links("director", catalog.director_links(raw, directors))
    tables = {
        "movies": movies, "genres": genres, "directors": directors,
        "movie_genres": genre_pairs.join(movies, "movie_id", "left_semi"),
        "movie_directors": director_pairs.join(movies, "movie_id", "left_semi"),
        "rejected_rows": before["rejected_rows"].unionByName(catalog.rejected_rows(raw)).distinct(),
        "orphan_links": catalog.link_orphans(genre_pairs, director_pairs, movies),
    }
    written = write_together(spark, tables, f"{out}/v{versions[-1] + 1}", before_commit=lambda new, _: check_keys(new))

    def names(link: str) -> DataFrame:
        linked = written[f"movie_{link}s"].join(added, "movie_id", "left_semi").join(written[f"{link}s"], f"{link}_id")
        return linked.groupBy("movie_id").agg(F.array_sort(F.collect_set("name")).alias(f"{link}s"))

    def listed(column: str):
        return F.coalesce(column, F.array().cast("array<string>")).alias(column)

    return (added.join(names("genre"), "movie_id", "left").join(names("director"), "movie_id", "left")
            .select("movie_id", "upload_id", "title", "year", listed("genres"), listed("directors")))


def upload_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the movie catalog, then add the movies of the uploaded files to it."""
    out = scratch_dir(spark, "upload_catalog")
    normalize_catalog(spark, read_table(spark, folder, "movie_file"), out)
    recs = up.records(read_table(spark, folder, "upload_lines")).persist()
    added = add_movie_files(spark, movie_file_rows(recs), out)
    recs.unpersist()
    return added
