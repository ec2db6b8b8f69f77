"""Compare two versions of a keyed table: how many keys came, went or changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fractions that differ by less than this share of the larger one are equal.
TOLERANCE = 1e-6


def _differs(before: Column, after: Column, kind: str) -> Column:
    """Null-safe inequality; floating-point values may differ by rounding."""
    if kind not in ("double", "float"):
        return ~before.eqNullSafe(after)
    near = F.abs(before - after) <= TOLERANCE * F.greatest(F.abs(before), F.abs(after))
    return ~(before.eqNullSafe(after) | F.coalesce(near, F.lit(False)))


def _compare(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key of either version: whether it is in_old, in_new, and in both with another value that differs."""
    kinds = {name: kind for name, kind in after.dtypes if name not in keys}
    values = F.struct(F.lit(True).alias("present"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(kinds)])
    none = F.lit(None)
    both = before.select(*keys, values.alias("old"), none.alias("new")).unionByName(
        after.select(*keys, none.alias("old"), values.alias("new"))
    )
    sides = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differs = F.lit(False)
    for i, kind in enumerate(kinds.values()):
        differs = differs | _differs(F.col(f"old.v{i}"), F.col(f"new.v{i}"), kind)
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return sides.select(*keys, old.alias("in_old"), new.alias("in_new"), (old & new & differs).alias("differs"))


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: n_rows of the later version, and n_added, n_removed and n_changed keys since the earlier one.

    Both versions have the same columns and at most one row per key.  They
    meet in one aggregation by key, in which null key fields are equal.
    """
    old, new = F.col("in_old"), F.col("in_new")
    return _compare(before, after, keys).agg(
        F.count_if(new).alias("n_rows"),
        F.count_if(new & ~old).alias("n_added"),
        F.count_if(old & ~new).alias("n_removed"),
        F.count_if(F.col("differs")).alias("n_changed"),
    )


def count_pair_changes(
    before: DataFrame, after: DataFrame, shared: Sequence[str], parts: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    """The counts of :func:`count_changes` for a table whose rows pair two parts.

    Within each value of the ``shared`` key columns, which are never null,
    every first part goes with every second part.  ``parts`` names, for both,
    the part's own key column and its other columns.  The parts are read from
    the rows of both versions and compared; a pair is in a version when both
    parts are, and unchanged when neither changed, so the pairs are counted by
    products.  Only distinct parts are shuffled, never the far more numerous pairs.
    """
    old, new = F.col("in_old"), F.col("in_new")
    counts = []
    for i, (key, values) in enumerate(parts):
        columns = [*shared, key, *values]
        compared = _compare(before.select(*columns).distinct(), after.select(*columns).distinct(), [*shared, key])
        counts.append(
            compared.groupBy(*shared).agg(
                F.count_if(old).alias(f"old{i}"),
                F.count_if(new).alias(f"new{i}"),
                F.count_if(old & new).alias(f"both{i}"),
                F.count_if(old & new & ~F.col("differs")).alias(f"same{i}"),
            )
        )
    n_old, n_new, n_both, n_same = (F.col(f"{c}0") * F.col(f"{c}1") for c in ("old", "new", "both", "same"))
    totals = {"n_rows": n_new, "n_added": n_new - n_both, "n_removed": n_old - n_both, "n_changed": n_both - n_same}
    return counts[0].join(counts[1], list(shared)).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in totals.items()]
    )
