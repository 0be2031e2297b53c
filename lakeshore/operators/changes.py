"""Row-level changes expressed as DataFrame plans: UPDATE, DELETE and MERGE.

Each function returns the complete new table contents; the caller stores them
as the next version (``lakeshore.tables.versioned``). Conditions are evaluated
on the old row once, and a NULL condition counts as false, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATED = "__updated"
INSERTED = "__inserted"


def holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET c = expr WHERE p`` with an ``__updated`` flag column.

    All assignments read the old row, because they sit in one projection.
    """
    cond = holds(predicate)
    cols = [F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
            else F.col(c) for c in df.columns]
    return df.select(*cols, cond.alias(UPDATED))


def delete_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """``DELETE FROM t [WHERE p]``: rows where ``p`` is NULL are kept."""
    if predicate is None:
        return df.limit(0)
    return df.where(~holds(predicate))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic, NULL lowest).

    Uses ``max`` over a struct whose leading fields are the ordering columns.
    Unlike a window, ``max`` aggregates partially before the shuffle, so a key
    holding a third of all rows is reduced inside each task first.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("__best")[c].alias(c)
                                                     for c in order + rest]).select(*df.columns)


class _Side:
    """The columns of one side of a merge, by their own names."""

    def __init__(self, names: dict[str, str]):
        self._names = names

    def __getitem__(self, column: str) -> Column:
        return F.col(self._names[column])


def merge_matched(target: DataFrame, source: DataFrame, keys: list[str],
                  matched_condition, matched_set: dict[str, object]) -> DataFrame:
    """``target`` with its matched rows updated, and the flags of ``merge_upsert``."""
    s_cols = {c: f"__s_{c}" for c in source.columns}
    rest = [c for c in source.columns if c not in keys]
    once = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__s_rows"),
                                     F.first(F.struct(F.lit(0), *rest)).alias("__s"))
    s = once.select(*[F.col(k).alias(s_cols[k]) for k in keys],
                    *[F.col("__s")[c].alias(s_cols[c]) for c in rest], "__s_rows")
    same = reduce(Column.__and__, [F.col(k) == F.col(s_cols[k]) for k in keys])
    t_side, s_side = _Side({c: c for c in target.columns}), _Side(s_cols)
    repeated = F.raise_error(F.lit("several source rows match one target row")).cast("boolean")
    do_update = (F.when(F.col("__s_rows") > 1, repeated)
                 .when(F.col("__s_rows") == 1, holds(matched_condition(t_side, s_side)))
                 .otherwise(F.lit(False)))
    return target.join(s, same, "left").select(
        *[F.when(do_update, matched_set[c](t_side, s_side)).otherwise(F.col(c)).alias(c)
          if c in matched_set else F.col(c) for c in target.columns],
        do_update.alias(UPDATED), F.lit(False).alias(INSERTED))


def merge_unmatched(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The source rows whose key ``target`` lacks, with the flags of ``merge_upsert``."""
    return (source.join(target.select(*keys), keys, "left_anti")
            .select(*target.columns, F.lit(False).alias(UPDATED), F.lit(True).alias(INSERTED)))


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 matched_condition, matched_set: dict[str, object]) -> DataFrame:
    """``MERGE INTO t USING s ON keys WHEN MATCHED AND cond THEN UPDATE SET ...
    WHEN NOT MATCHED THEN INSERT *``.

    A target row that several source rows match is an error. ``matched_condition`` and the
    values of ``matched_set`` are functions ``(t, s) -> Column`` over the
    target and source columns. The result carries ``__updated`` and
    ``__inserted`` flags for metrics.

    Plan: target rows are left-joined to the source (the source side is
    broadcast when the optimizer measures it small, so the target is never
    shuffled), and new source rows come from an anti join against the target's
    key columns only. NULL keys never match.
    """
    return merge_matched(target, source, keys, matched_condition, matched_set).unionByName(
        merge_unmatched(target, source, keys))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: list[str],
                      insert_condition: Column | None = None, null_safe: bool = False) -> DataFrame:
    """``MERGE INTO t USING s ON keys WHEN NOT MATCHED [AND cond] THEN INSERT *``.

    Returns only the rows to append. Rows repeated inside the source are each
    appended; a rerun with the same source appends nothing because every row
    now has a match. Equality is plain ``=``, so NULL never matches, unless
    ``null_safe`` makes NULL equal NULL.
    """
    src = source if insert_condition is None else source.where(holds(insert_condition))
    cond = reduce(Column.__and__, [src[k].eqNullSafe(target[k]) if null_safe else src[k] == target[k]
                                   for k in keys])
    return src.join(target.select(*keys), cond, "left_anti").select(*target.columns)
