"""The movie-rental jobs, built from the generic operators."""
