"""The movie-rental schema as one bundle of derived tables.

``RentalTables`` starts from the three received inputs (the raw catalog, the
renters and the rental events) and builds each declared table on first use,
so a job only computes what it reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from normalform.plans import catalog, rentals
from normalform.sources.tables import read_table


@dataclass
class RentalTables:
    movie_file: DataFrame
    renters: DataFrame | None = None
    rental_events: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, renters: bool = True,
                    rentals: bool = True) -> "RentalTables":
        return cls(
            movie_file=read_table(spark, folder, "movie_file"),
            renters=read_table(spark, folder, "renters") if renters else None,
            rental_events=read_table(spark, folder, "rentals") if rentals else None,
        )

    @cached_property
    def movies(self) -> DataFrame:
        return catalog.movie_entity(self.movie_file)

    @cached_property
    def directors(self) -> DataFrame:
        return catalog.director_dimension(self.movie_file)

    @cached_property
    def genres(self) -> DataFrame:
        return catalog.genre_dimension(self.movie_file)

    @cached_property
    def movie_directors(self) -> DataFrame:
        return catalog.director_links(self.movie_file, self.directors, match="whole")

    @cached_property
    def movie_directors_token(self) -> DataFrame:
        return catalog.director_links(self.movie_file, self.directors, match="token")

    @cached_property
    def movie_genres(self) -> DataFrame:
        return catalog.genre_links(self.movie_file, self.genres)

    @cached_property
    def customers(self) -> DataFrame:
        return rentals.renter_load(self.renters)

    @cached_property
    def rentals(self) -> DataFrame:
        """The rentals table with surrogate ids."""
        return rentals.rental_load(self.rental_events, self.customers, self.movies)

    @cached_property
    def loaded_rentals(self) -> DataFrame:
        """The rows of the rentals table, for jobs that do not need the ids."""
        return rentals.loaded_rentals(self.rental_events, self.customers, self.movies)

    def report(self, match: str = "whole") -> DataFrame:
        """The rental report; dimension ids are not needed, so names are joined directly."""
        return rentals.report_from_names(
            self.movies, catalog.director_name_links(self.movie_file, match),
            rentals.distinct_rentals(self.rental_events),  # the report's joins drop orphans
            self.customers, catalog.genre_name_links(self.movie_file))
