"""Row images: a whole row as the JSON object an audit log stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_json(*cols) -> Column:
    """Compact JSON of the columns in the given order, NULL fields kept.

    Values keep their JSON types (text becomes a JSON string); non-ASCII
    characters are written as themselves and control characters escaped.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
