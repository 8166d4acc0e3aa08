"""Keyed writes as pure functions from an old table to a new one.

Parquet tables cannot be updated in place, so every write returns the new
table (and, where auditing needs it, the per-row changes) and the caller
writes it to a new location.  Batches applied "one after another" are
resolved set-wise: the outcome for a key depends only on the last batch that
touches it, so no driver loop over batches is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normalform.operators.checks import duplicates


def by_position(df: DataFrame, names: list[str], skip: int = 0) -> DataFrame:
    """Rename the columns after the first ``skip`` to ``names``, by position."""
    cols = df.columns
    kept = [F.col(f"`{c}`") for c in cols[:skip]]
    renamed = [F.col(f"`{c}`").alias(n) for c, n in zip(cols[skip:], names)]
    if len(cols) - skip != len(names):
        raise ValueError(f"expected {len(names)} columns after position {skip}, got {len(cols) - skip}")
    return df.select(*kept, *renamed)


def rejected_batches(batches: DataFrame, key: str, batch_col: str) -> DataFrame:
    """(batch, key, copies) for every non-NULL key repeated within one batch."""
    return duplicates(batches, [batch_col, key])


def accepted_rows(batches: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Rows of batches without a repeated non-NULL key."""
    bad = rejected_batches(batches, key, batch_col).select(batch_col).distinct()
    return batches.join(bad, batch_col, "left_anti")


def latest_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per key (a map-side-combined ``max_by``)."""
    others = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__b"))
    return best.select(key, *[F.col(f"__b.`{c}`").alias(c) for c in others])


def upsert_batches(target: DataFrame, batches: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Merge batches into ``target`` one after another, by ``key``.

    A batch that repeats a non-NULL key is rejected whole.  Otherwise every
    row replaces all columns of the row with an equal key (NULLs included)
    or is added; a NULL key never matches, so NULL-key rows are always added.
    The result equals applying the batches in ``batch_col`` order.
    """
    cols = target.columns
    ok = accepted_rows(batches, key, batch_col)
    keyed = ok.where(F.col(key).isNotNull())
    latest = latest_per_key(keyed.select(batch_col, *cols), key, batch_col).select(*cols)
    untouched = target.join(keyed.select(key).distinct(), key, "left_anti")
    null_keys = ok.where(F.col(key).isNull()).select(*cols)
    return untouched.unionByName(latest).unionByName(null_keys)


def insert_ignore_batches(target: DataFrame, batches: DataFrame, key: str,
                          batch_col: str) -> DataFrame:
    """Insert only rows whose key is new; existing rows never change.

    Batches apply in ``batch_col`` order: a new key is taken from the first
    batch that holds it, and within that batch from the first row by the
    other columns ascending, NULLs last.  NULL-key rows are always added.
    """
    cols = target.columns
    others = [c for c in cols if c != key]
    new = (batches.where(F.col(key).isNotNull())
           .join(target.select(key), key, "left_anti"))
    order = [F.col(batch_col)]
    for c in others:
        order += [F.col(c).isNull(), F.col(c)]
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                    *[F.col(c).alias(f"v_{c}") for c in others])
    first = new.groupBy(key).agg(F.min(rank).alias("__b"))
    picked = first.select(key, *[F.col(f"__b.v_{c}").alias(c) for c in others]).select(*cols)
    null_keys = batches.where(F.col(key).isNull()).select(*cols)
    return target.unionByName(picked).unionByName(null_keys)


def update_where(target: DataFrame, cond: Column, values: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Set ``values`` on rows matching ``cond``.

    Returns (new table, changes) where changes holds ``old`` and ``new``
    struct images of every updated row.  A NULL condition matches nothing.
    """
    cols = target.columns
    hit = F.coalesce(cond, F.lit(False))
    marked = target.withColumn("__hit", hit)
    new_cols = [values[c].alias(c) if c in values else F.col(c) for c in cols]
    updated = marked.select(*[F.when(F.col("__hit"), v).otherwise(F.col(c)).alias(c)
                              for c, v in zip(cols, new_cols)])
    changes = marked.where("__hit").select(F.struct(*cols).alias("old"),
                                           F.struct(*new_cols).alias("new"))
    return updated, changes


def delete_where(target: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Remove rows matching ``cond`` (a NULL condition keeps the row).

    Returns (new table, removed rows).
    """
    hit = F.coalesce(cond, F.lit(False))
    return target.where(~hit), target.where(hit)


def previous_in_order(rows: DataFrame, key: str, order_col: str, image: Column,
                      name: str = "prev") -> DataFrame:
    """Add the ``image`` of the previous row of the same key in ``order_col`` order."""
    w = Window.partitionBy(key).orderBy(order_col)
    return rows.withColumn(name, F.lag(image).over(w))


def cascade_delete(targets: DataFrame, key: str, children: dict[str, DataFrame],
                   restricting: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Delete parent keys with their child rows, unless a restricting child refers to them.

    ``targets`` holds the keys chosen for deletion; ``children`` map a name to
    a child table whose ``key`` column cascades; ``restricting`` is a child
    table whose references block a delete.  Returns (deleted keys, blocked
    keys with their reference count ``rentals``, remaining child tables).
    """
    refs = (restricting.join(targets.select(key), key, "left_semi")
            .groupBy(key).agg(F.count(F.lit(1)).alias("rentals")))
    deleted = targets.select(key).join(refs.select(key), key, "left_anti")
    remaining = {name: child.join(deleted, key, "left_anti") for name, child in children.items()}
    return deleted, refs, remaining


def append_rows(target: DataFrame, rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The target with ``rows`` appended by column name.

    Columns missing from ``rows`` become NULL and values are cast to the
    target's types.  With ``key``, appending a row whose non-NULL key is
    already in the target (or twice in ``rows``) raises
    :class:`~normalform.operators.checks.ConstraintViolation`.
    """
    from normalform.operators.checks import ConstraintViolation

    present = set(rows.columns)
    shaped = rows.select(*[(F.col(f"`{f.name}`") if f.name in present else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in target.schema.fields])
    if key:
        keyed = shaped.dropna(subset=key)
        clash = keyed.join(target.select(*key), key, "left_semi").limit(1).count()
        if clash or duplicates(keyed, key).limit(1).count():
            raise ConstraintViolation(f"appended rows repeat the key {key}")
    return target.unionByName(shaped)
