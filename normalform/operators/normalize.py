"""Normalization: multi-valued cells into dimension and bridge tables.

A list cell such as ``'Animation, Comedy,Short'`` becomes one row per token
(first normal form), the distinct tokens become a numbered dimension, and the
(entity key, dimension id) pairs become a bridge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.functions.text import split_list, strip_spaces
from normalform.operators.keys import append_ids, dense_ids


def explode_tokens(df: DataFrame, col: str, out: str, sep: str = ",",
                   drop: tuple[str, ...] = (), skip_cells: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-trimmed token of ``col``; other columns repeated.

    NULL cells give no rows.  Cells equal to one of ``skip_cells`` are skipped
    before splitting and tokens equal to one of ``drop`` after trimming.
    """
    cell = F.col(col)
    kept = df.where(cell.isNotNull())
    if skip_cells:
        kept = kept.where(~cell.isin(*skip_cells))
    tokens = kept.select("*", F.explode(split_list(cell, sep)).alias("__tok"))
    tokens = tokens.withColumn(out, strip_spaces("__tok")).drop("__tok")
    if drop:
        tokens = tokens.where(~F.col(out).isin(*drop))
    return tokens


def number_names(names: DataFrame, name_col: str, id_col: str,
                 existing: DataFrame | None = None) -> DataFrame:
    """A dimension: distinct names numbered in code-point order.

    With ``existing`` (``id_col``, ``name_col``), names already present keep
    their ids and only new names are numbered after the largest id, so a
    repeated load adds nothing.
    """
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    if existing is None:
        return dense_ids(distinct, id_col, [name_col]).select(id_col, name_col)
    new = distinct.join(existing.select(name_col), name_col, "left_anti")
    added = append_ids(existing, new, id_col, [name_col]).select(id_col, name_col)
    return existing.select(id_col, name_col).unionByName(added)


def bridge(pairs: DataFrame, key_col: str, name_col: str, dim: DataFrame,
           dim_id: str, dim_name: str = "name") -> DataFrame:
    """Distinct (key, dimension id) pairs for (key, name) rows whose name is in ``dim``."""
    d = dim.select(F.col(dim_name).alias("__name"), F.col(dim_id))
    return (pairs.join(d, pairs[name_col] == d["__name"], "inner")
            .select(key_col, dim_id).distinct())
