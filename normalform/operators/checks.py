"""Constraint checks as data-quality jobs.

Each check returns the violating rows instead of raising, so a job can
quarantine them; :func:`enforce` raises when a check that must be empty is
not.  All checks are single shuffles (or none) and never collect rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.functions.text import breaks_length


class ConstraintViolation(ValueError):
    """Raised when a constraint that must hold does not."""


def duplicates(df: DataFrame, keys: list[str], count_col: str = "copies") -> DataFrame:
    """Key values that occur in two or more rows; rows with a NULL key never collide."""
    keyed = df.dropna(subset=keys)
    return (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def nulls(df: DataFrame, cols: list[str], id_cols: list[str]) -> DataFrame:
    """One row per row and required column that is NULL: ``id_cols``, ``rule``."""
    rules = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.select(*id_cols, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def orphans(child: DataFrame, parent: DataFrame, child_cols: list[str],
            parent_cols: list[str] | None = None) -> DataFrame:
    """Child rows whose foreign key has no parent.  A NULL foreign key passes."""
    parent_cols = parent_cols or child_cols
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = [child[c] == keys[f"__p{i}"] for i, c in enumerate(child_cols)]
    return child.dropna(subset=child_cols).join(keys, cond, "left_anti")


def length_violations(df: DataFrame, limits: dict[str, int], id_cols: list[str],
                      rule_suffix: str = "_length") -> DataFrame:
    """Values longer than their limit with a non-space character beyond it."""
    checks = [F.when(breaks_length(c, n), F.struct(F.lit(c + rule_suffix).alias("rule"),
                                                  F.col(c).cast("string").alias("value")))
              for c, n in limits.items()]
    return df.select(*id_cols, F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("__v")
                     ).select(*id_cols, "__v.rule", "__v.value")


def enforce(check: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``check`` has any row."""
    if check.limit(1).count() > 0:
        raise ConstraintViolation(what)
