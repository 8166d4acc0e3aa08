"""Customers, rentals and the rental report.

``renter_load`` and ``rental_load`` turn the received renters and rental
events into the declared ``customers`` and ``rentals`` tables, quarantining
rows that break a constraint.  ``rental_report`` joins the normalized catalog
to them: one line per rental group with the movie's genres in one string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.functions.lists import repeat_each
from normalform.functions.text import breaks_length, fit_length
from normalform.operators.checks import length_violations
from normalform.operators.keys import dense_ids

# Length limits of the customers table, in characters.
CUSTOMER_LIMITS = {"customer_name": 100, "gender": 1, "phone": 20, "email": 100}

RENTAL_COLUMNS = ["customer_id", "movie_id", "rental_date", "return_date", "recorded_at"]

REPORT_COLUMNS = ["movie_title", "release_date", "director_name", "customer_name", "age",
                  "genre_names", "rental_date", "return_date"]


def renter_violations(renters: DataFrame) -> DataFrame:
    """Renter rows that break the customers table: (customer_id, rule, value)."""
    name_null = (renters.where(F.col("customer_name").isNull())
                 .select("customer_id", F.lit("name_null").alias("rule"),
                         F.lit(None).cast("string").alias("value")))
    limits = {c: n for c, n in CUSTOMER_LIMITS.items()}
    too_long = length_violations(renters, limits, ["customer_id"])
    rename = {"customer_name_length": "name_length"}
    too_long = too_long.withColumn(
        "rule", F.coalesce(*[F.when(F.col("rule") == k, F.lit(v)) for k, v in rename.items()],
                           F.col("rule")))
    return name_null.unionByName(too_long)


def _fits_customers() -> Column:
    ok = F.col("customer_name").isNotNull()
    for c, n in CUSTOMER_LIMITS.items():
        ok = ok & ~breaks_length(c, n)
    return ok


def rejected_renters(renters: DataFrame) -> DataFrame:
    """Renter rows that :func:`renter_load` leaves out."""
    return renters.where(~_fits_customers())


def renter_load(renters: DataFrame) -> DataFrame:
    """The ``customers`` table: renters that fit its limits, text as stored.

    A value longer than its limit is stored cut to the limit when only spaces
    are cut off; any other over-long value, or a NULL name, quarantines the
    row (see :func:`renter_violations`).
    """
    return renters.where(_fits_customers()).select(
        "customer_id",
        fit_length("customer_name", CUSTOMER_LIMITS["customer_name"]).alias("customer_name"),
        fit_length("gender", CUSTOMER_LIMITS["gender"]).alias("gender"),
        F.col("age"),
        fit_length("phone", CUSTOMER_LIMITS["phone"]).alias("phone"),
        fit_length("email", CUSTOMER_LIMITS["email"]).alias("email"),
    )


def distinct_rentals(rentals: DataFrame) -> DataFrame:
    """Rental events with redeliveries (rows equal in all columns) removed."""
    return rentals.select(*RENTAL_COLUMNS).distinct()


def rental_orphans(rentals: DataFrame, customers: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rentals whose renter or movie is missing: ``missing`` in customer/movie/both."""
    tagged = _tag_missing(distinct_rentals(rentals), customers, movies)
    return tagged.where(F.col("missing").isNotNull())


def _tag_missing(rows: DataFrame, customers: DataFrame, movies: DataFrame) -> DataFrame:
    cust = customers.select(F.col("customer_id").alias("__c"), F.lit(True).alias("__has_c")).distinct()
    mov = movies.select(F.col("movie_id").cast("bigint").alias("__m"), F.lit(True).alias("__has_m")).distinct()
    joined = (rows.join(cust, rows["customer_id"] == cust["__c"], "left")
              .join(mov, rows["movie_id"] == mov["__m"], "left"))
    miss_c = F.col("customer_id").isNotNull() & F.col("__has_c").isNull()
    miss_m = F.col("movie_id").isNotNull() & F.col("__has_m").isNull()
    missing = (F.when(miss_c & miss_m, "both").when(miss_c, "customer").when(miss_m, "movie"))
    return joined.select(*RENTAL_COLUMNS, missing.alias("missing"))


def loaded_rentals(rentals: DataFrame, customers: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rentals whose references are present (or NULL), without ids."""
    tagged = _tag_missing(distinct_rentals(rentals), customers, movies)
    return tagged.where(F.col("missing").isNull()).drop("missing")


def rental_load(rentals: DataFrame, customers: DataFrame, movies: DataFrame) -> DataFrame:
    """The ``rentals`` table: distinct rentals with both references present.

    NULL references pass.  ``rental_id`` numbers the rentals 1, 2, ... by
    recorded_at, customer_id, movie_id, rental_date, return_date (NULLs last).
    """
    loaded = loaded_rentals(rentals, customers, movies)
    with_ids = dense_ids(loaded, "rental_id",
                         ["recorded_at", "customer_id", "movie_id", "rental_date", "return_date"])
    return with_ids.select("rental_id", *RENTAL_COLUMNS)


def rental_report(movies: DataFrame, movie_directors: DataFrame, directors: DataFrame,
                  rentals: DataFrame, customers: DataFrame, movie_genres: DataFrame,
                  genres: DataFrame) -> DataFrame:
    """The report over the declared tables (bridges hold dimension ids)."""
    director_names = movie_directors.join(
        directors.select("director_id", F.col("name").alias("director_name")), "director_id"
    ).select("movie_id", "director_name")
    genre_names = movie_genres.join(genres, "genre_id").select("movie_id", "name")
    return report_from_names(movies, director_names, rentals, customers, genre_names)


def report_from_names(movies: DataFrame, director_names: DataFrame, rentals: DataFrame,
                      customers: DataFrame, genre_names: DataFrame) -> DataFrame:
    """One line per (movie, director, customer name, age, rental and return date).

    ``director_names`` holds distinct (movie_id, director_name) and
    ``genre_names`` distinct (movie_id, name).  ``genre_names`` of a line
    lists the genre names of every joined row of the group in code-point
    order, repeats kept: two look-alike rentals of a movie with genres A and B
    give ``'A, A, B, B'``.  Movies without a director, genre or rental drop
    out, as do rentals without a customer.

    Rather than multiplying every rental by the movie's genres and directors
    before grouping, rentals are first counted per group key (``r``), which
    combines map-side and so copes with a hot movie.  The movie's sorted
    genre list is built once per movie, and each genre is repeated ``r``
    times, which is exactly the sorted multiset the full join would give.
    """
    per_group = (rentals.join(customers.select("customer_id", "customer_name", "age"), "customer_id")
                 .groupBy("movie_id", "customer_name", "age", "rental_date", "return_date")
                 .agg(F.count(F.lit(1)).alias("r")))
    movie_genre_list = (genre_names.groupBy("movie_id")
                        .agg(F.array_sort(F.collect_list("name")).alias("genre_list")))
    described = (movies.select("movie_id", "title", "release_date").join(director_names, "movie_id")
                 .join(movie_genre_list, "movie_id").withColumn("movie_id", F.col("movie_id").cast("bigint")))
    joined = per_group.join(described, "movie_id")  # the rentals meet the movies once
    return joined.select(
        F.col("title").alias("movie_title"), "release_date", "director_name",
        "customer_name", "age",
        F.array_join(repeat_each("genre_list", "r"), ", ").alias("genre_names"),
        "rental_date", "return_date")
