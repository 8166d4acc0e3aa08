"""normalform: turn flat files into clean, auditable relational tables on Spark.

The package is organised by role:

* ``functions``  - column expressions (text rules, JSON images, sorted joins).
* ``sources``    - CSV import and export, delimited uploads, table write modes.
* ``operators``  - schema-generic DataFrame operators: keys, checks, merges,
  audit logs, normalization, graph components, sketches, similarity.
* ``plans``      - the movie-rental jobs built from those operators.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

from normalform.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
