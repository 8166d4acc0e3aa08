"""Text rules: trimming, literal splitting, strict casts, length limits, names.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Text that may become a 32-bit integer: an optional sign, then decimal digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A calendar date written as 4-digit year, 1-2 digit month, 1-2 digit day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_FORMAT = "yyyy-M-d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove U+0020 spaces (and nothing else) from both ends."""
    return F.trim(_col(c), F.lit(" "))


def java_literal_regex(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", sep)


def split_list(c, sep: str = ",") -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty pieces.

    ``''`` gives one empty piece and ``'A,'`` gives ``['A', '']``, as a
    regular-expression table split does.
    """
    return F.split(_col(c), java_literal_regex(sep), -1)


def int32_or_null(c) -> Column:
    """The 32-bit integer written by the text, or NULL if it is not one.

    The text may carry surrounding spaces, a sign and leading zeros.  Values
    outside the 32-bit range give NULL, never an error.
    """
    t = strip_spaces(c)
    digits = F.regexp_replace(t, r"^[+-]?0*", "")
    magnitude = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(
        digits.try_cast("bigint"))
    signed = F.when(t.startswith("-"), -magnitude).otherwise(magnitude)
    ok = t.rlike(INT_PATTERN) & (F.length(digits) <= 10)
    in_range = signed.between(INT32_MIN, INT32_MAX)
    return F.when(ok & in_range, signed.cast("int"))


def is_int32_text(c) -> Column:
    """True where the text is a 32-bit integer by :func:`int32_or_null`."""
    return int32_or_null(c).isNotNull()


def strict_date_or_null(c, fmt: str = DATE_FORMAT) -> Column:
    """The date written as ``yyyy-M-d`` (a real calendar day), else NULL.

    Spark's plain date cast also accepts a bare year or trailing text, so the
    shape is checked first and the parse is strict.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, fmt))


def fit_length(c, limit: int) -> Column:
    """The value as stored in a column of at most ``limit`` characters.

    A longer value is cut to the limit when everything beyond it is spaces;
    otherwise the result is NULL (see :func:`breaks_length`).
    """
    c = _col(c)
    fits = F.length(c) <= limit
    cut = F.substring(c, 1, limit)
    tail_blank = F.rtrim(F.substring(c, limit + 1, 1 << 30)) == ""
    return F.when(fits, c).when(tail_blank, cut)


def breaks_length(c, limit: int) -> Column:
    """True where a non-NULL value exceeds ``limit`` with a non-space beyond it."""
    c = _col(c)
    return c.isNotNull() & (F.length(F.rtrim(c)) > limit)


def name_from_path(c) -> Column:
    """The table name a file path is imported under.

    Takes the part after the last ``/`` or ``\\``, drops the last extension,
    turns every character outside ``[A-Za-z0-9_]`` into ``_`` and puts ``_``
    before a leading digit.  Case is kept.
    """
    base = F.regexp_replace(_col(c), r"^.*[/\\]", "")
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    safe = F.regexp_replace(stem, r"[^A-Za-z0-9_]", "_")
    return F.regexp_replace(safe, r"^([0-9])", "_$1")
