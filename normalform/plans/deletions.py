"""What a deletion in the rental database takes along, and what forbids it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.plans.model import RentalTables


def _uses(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``id, name``: how many rows refer to each id."""
    return (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("id"))
            .agg(F.count(F.lit(1)).alias(name)))


def delete_impact(tables: RentalTables) -> DataFrame:
    """``table_name, id, links, rentals, can_delete`` of every movie, genre, director and customer.

    Each row is judged as if it alone were deleted: its links go with it, and a
    rental that refers to it forbids the deletion.  NULL references do not count.
    """
    movies = tables.movies.select("movie_id")
    genre_links, director_links = (links.join(movies, "movie_id", "left_semi")
                                   for links in (tables.movie_genres, tables.movie_directors))
    movie_links = genre_links.select("movie_id").unionAll(director_links.select("movie_id"))
    rentals = tables.loaded_rentals.select("movie_id", "customer_id")
    judged = [("movies", movies, "movie_id", _uses(movie_links, "movie_id", "links"), _uses(rentals, "movie_id", "rentals")),
              ("genres", tables.genres, "genre_id", _uses(genre_links, "genre_id", "links"), None),
              ("directors", tables.directors, "director_id", _uses(director_links, "director_id", "links"), None),
              ("customers", tables.customers, "customer_id", None, _uses(rentals, "customer_id", "rentals"))]
    found = None
    for name, rows, key, links, uses in judged:
        ids = rows.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("id"))
        for counts, column in ((links, "links"), (uses, "rentals")):
            ids = ids.join(counts, "id", "left") if counts else ids.withColumn(column, F.lit(0))
        ids = ids.select("table_name", "id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("links", "rentals")))
        found = ids if found is None else found.unionByName(ids)
    return found.withColumn("can_delete", F.col("rentals") == 0)
