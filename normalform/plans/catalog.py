"""The movie catalog: validation, typed movies, dimensions and bridges.

The raw catalog is a flat, all-text file with one row per delivered movie.
Genres and directors are comma-separated lists.  This module decomposes it
into third normal form:

* ``movies``          one typed row per movie id (titled, valid rows only)
* ``genres``          every trimmed genre token, ``''`` and ``'N/A'`` included
* ``directors``       every cleaned director name
* ``movie_genres``    (movie_id, genre_id)
* ``movie_directors`` (movie_id, director_id), matched on the whole cell or
  name by name
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.functions.text import int32_or_null, strict_date_or_null
from normalform.operators.normalize import bridge, explode_tokens, number_names
from normalform.operators.spellings import similar_names

CATALOG_COLUMNS = [
    "movie_id", "title", "year", "rating", "runtime", "genre", "released",
    "director", "imdbrating", "imdbvotes", "plot", "fullplot", "language",
    "country", "awards", "lastupdated", "type",
]

# Length limits of the typed movies table, in characters.
RATING_LIMIT = 50
RUNTIME_LIMIT = 40

# Placeholder director cells and names that mean "no director".
DIRECTOR_PLACEHOLDERS = ("", "N/A")


def _rtrim_len(c: str):
    return F.length(F.rtrim(F.col(c)))


def validation_failures(raw: DataFrame) -> DataFrame:
    """Values of the catalog that do not fit the typed movie schema.

    One row per distinct (movie_id, rule, value): ``movie_id`` for every row
    whose id is NULL or not a 32-bit integer; for titled rows also ``year``
    (not an integer), ``released`` (not a ``yyyy-M-d`` calendar date),
    ``rating`` (over 50 characters without trailing spaces) and ``runtime``
    (over 40).
    """
    titled = F.col("title").isNotNull()
    checks = F.array(
        F.when(int32_or_null("movie_id").isNull(),
               F.struct(F.lit("movie_id").alias("rule"), F.col("movie_id").alias("value"))),
        F.when(titled & F.col("year").isNotNull() & int32_or_null("year").isNull(),
               F.struct(F.lit("year").alias("rule"), F.col("year").alias("value"))),
        F.when(titled & F.col("released").isNotNull() & strict_date_or_null("released").isNull(),
               F.struct(F.lit("released").alias("rule"), F.col("released").alias("value"))),
        F.when(titled & (_rtrim_len("rating") > RATING_LIMIT),
               F.struct(F.lit("rating").alias("rule"), F.col("rating").alias("value"))),
        F.when(titled & (_rtrim_len("runtime") > RUNTIME_LIMIT),
               F.struct(F.lit("runtime").alias("rule"), F.col("runtime").alias("value"))),
    )
    return (raw.select("movie_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("f"))
            .select("movie_id", "f.rule", "f.value").distinct())


def _row_fails(raw: DataFrame):
    titled = F.col("title").isNotNull()
    return (int32_or_null("movie_id").isNull()
            | (titled & F.col("year").isNotNull() & int32_or_null("year").isNull())
            | (titled & F.col("released").isNotNull() & strict_date_or_null("released").isNull())
            | (titled & (F.coalesce(_rtrim_len("rating"), F.lit(0)) > RATING_LIMIT))
            | (titled & (F.coalesce(_rtrim_len("runtime"), F.lit(0)) > RUNTIME_LIMIT)))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Distinct catalog rows with at least one validation failure."""
    return raw.where(_row_fails(raw)).distinct()


def movie_entity(raw: DataFrame, prefer: tuple[str, ...] = ()) -> DataFrame:
    """The typed ``movies`` table: one row per movie id from titled, valid rows.

    When several rows share an id, the first by title, year, rating,
    runtime_minutes, release_date (ascending, NULLs last) is kept.  The choice
    is a grouped ``min`` over a struct, so it combines map-side and a movie
    listed many times never lands in one task whole.  The columns in ``prefer``
    count before the others and stay in the result.
    """
    typed = (raw.where(F.col("title").isNotNull() & ~_row_fails(raw))
             .select(int32_or_null("movie_id").alias("movie_id"), *prefer,
                     F.col("title"),
                     int32_or_null("year").alias("year"),
                     F.col("rating"),
                     F.col("runtime").alias("runtime_minutes"),
                     strict_date_or_null("released").alias("release_date")))
    order = []
    for c in [*prefer, "title", "year", "rating", "runtime_minutes", "release_date"]:
        order += [F.col(c).isNull(), F.col(c).alias(c)]
    best = typed.groupBy("movie_id").agg(F.min(F.struct(*order)).alias("b"))
    return best.select("movie_id", *(f"b.{c}" for c in prefer), "b.title", "b.year", "b.rating",
                       "b.runtime_minutes", "b.release_date")


def director_names(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned director names of every cell: split at ',', trimmed, placeholders dropped."""
    cols = (keep or []) + ["director"]
    return explode_tokens(raw.select(*cols), "director", "name",
                          drop=DIRECTOR_PLACEHOLDERS, skip_cells=DIRECTOR_PLACEHOLDERS)


def genre_names(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trimmed genre tokens of every non-NULL cell, ``''`` and ``'N/A'`` kept."""
    cols = (keep or []) + ["genre"]
    return explode_tokens(raw.select(*cols), "genre", "name")


def director_dimension(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``directors`` (director_id, name), numbered in code-point order of name."""
    return number_names(director_names(raw), "name", "director_id", existing)


def genre_dimension(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``genres`` (genre_id, name), numbered in code-point order of name."""
    return number_names(genre_names(raw), "name", "genre_id", existing)


def _with_int_id(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("__movie_id", int32_or_null("movie_id"))
            .where(F.col("__movie_id").isNotNull()))


def director_links(raw: DataFrame, directors: DataFrame, match: str = "whole") -> DataFrame:
    """``movie_directors`` (movie_id, director_id) for rows with an integer id.

    ``match='whole'`` compares the unsplit, untrimmed cell with a name, so
    co-directed and padded cells link to nothing.  ``match='token'`` links
    every cleaned name in the cell.
    """
    rows = _with_int_id(raw).select("__movie_id", "director")
    if match == "whole":
        pairs = rows.where(F.col("director").isNotNull()).withColumnRenamed("director", "__name")
    elif match == "token":
        pairs = director_names(rows.withColumnRenamed("director", "director"), keep=["__movie_id"]) \
            .withColumnRenamed("name", "__name")
    else:
        raise ValueError("match must be 'whole' or 'token'")
    out = bridge(pairs, "__movie_id", "__name", directors, "director_id")
    return out.select(F.col("__movie_id").alias("movie_id"), "director_id")


def genre_links(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """``movie_genres`` (movie_id, genre_id): one pair per movie and distinct token."""
    rows = _with_int_id(raw).select("__movie_id", "genre")
    pairs = genre_names(rows, keep=["__movie_id"]).withColumnRenamed("name", "__name")
    out = bridge(pairs, "__movie_id", "__name", genres, "genre_id")
    return out.select(F.col("__movie_id").alias("movie_id"), "genre_id")


def link_orphans(genre_pairs: DataFrame, director_pairs: DataFrame,
                 movies: DataFrame) -> DataFrame:
    """Bridge rows whose movie is not in ``movies``: (link, movie_id, linked_id)."""
    links = (genre_pairs.select(F.lit("genre").alias("link"), "movie_id",
                                F.col("genre_id").alias("linked_id"))
             .unionByName(director_pairs.select(F.lit("director").alias("link"), "movie_id",
                                                F.col("director_id").alias("linked_id"))))
    return links.join(movies.select("movie_id"), "movie_id", "left_anti") \
        .select("link", "movie_id", "linked_id")


def genre_first_normal_form(raw: DataFrame) -> DataFrame:
    """One row per catalog row and genre token (a multiset): movie_id, title, genre."""
    return genre_names(raw, keep=["movie_id", "title"]).select(
        "movie_id", "title", F.col("name").alias("genre"))


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Catalog ids that occur with two or more different rows (``versions``)."""
    distinct = raw.where(F.col("movie_id").isNotNull()).distinct()
    return (distinct.groupBy("movie_id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULLs, ``''`` values, ``'N/A'`` values, distinct values, longest value.

    Counts are one aggregation pass; distinct counts come from one shuffle
    of (column, value) pairs, which is partially aggregated map-side.
    """
    cols = raw.columns
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("s")).select("s.column_name", "s.v")
    per_value = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("v") == "", F.col("n")).otherwise(0)).alias("empty_values"),
        F.sum(F.when(F.col("v") == "N/A", F.col("n")).otherwise(0)).alias("na_values"),
        F.count("v").alias("distinct_values"),
        F.coalesce(F.max(F.length("v")), F.lit(0)).alias("max_length"),
    )
    names = raw.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(prof, "column_name", "left")
            .select("column_name",
                    F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                    F.coalesce("empty_values", F.lit(0)).cast("bigint").alias("empty_values"),
                    F.coalesce("na_values", F.lit(0)).cast("bigint").alias("na_values"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.coalesce("max_length", F.lit(0)).cast("int").alias("max_length")))


def director_name_links(raw: DataFrame, match: str = "whole") -> DataFrame:
    """Distinct (movie_id, director_name) pairs of the director bridge, without ids.

    Equal to joining :func:`director_links` with the dimension, but needs no
    numbering: a name is in the dimension exactly when some cell yields it.
    """
    rows = _with_int_id(raw).select("__movie_id", "director")
    names = director_names(raw).select(F.col("name").alias("__n")).distinct()
    if match == "whole":
        pairs = rows.where(F.col("director").isNotNull()).join(
            names, F.col("director") == F.col("__n"), "left_semi").select("__movie_id", F.col("director").alias("n"))
    elif match == "token":
        pairs = director_names(rows, keep=["__movie_id"]).select("__movie_id", F.col("name").alias("n"))
    else:
        raise ValueError("match must be 'whole' or 'token'")
    return pairs.select(F.col("__movie_id").alias("movie_id"), F.col("n").alias("director_name")).distinct()


def genre_name_links(raw: DataFrame) -> DataFrame:
    """Distinct (movie_id, name) pairs of the genre bridge, without ids."""
    rows = _with_int_id(raw).select("__movie_id", "genre")
    return genre_names(rows, keep=["__movie_id"]).select(
        F.col("__movie_id").alias("movie_id"), "name").distinct()


def name_variants(raw: DataFrame) -> DataFrame:
    """``name_a, name_b, distance, movies_a, movies_b``: directors whose names are at most two edits apart.

    The movies are those linked to each name where every name of a cell counts.
    """
    rows = _with_int_id(raw).select("__movie_id", "director")
    movies = (director_names(rows, keep=["__movie_id"]).groupBy("name")
              .agg(F.count_distinct("__movie_id").cast("bigint").alias("movies")))
    pairs = similar_names(director_names(raw))
    for side in "ab":
        pairs = pairs.join(movies.select(F.col("name").alias(f"name_{side}"), F.col("movies").alias(f"movies_{side}")),
                           f"name_{side}", "left")
    return pairs.select("name_a", "name_b", "distance",
                        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("movies_a", "movies_b")))
