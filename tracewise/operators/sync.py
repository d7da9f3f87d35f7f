"""Bringing an outdated copy of a table up to date.

Both tables are summed up by ranges of ids: how many rows a range holds, and
checksums of them that do not depend on their order.  Ranges are compared
from wide to narrow, like the levels of a tree, and rows are only compared in
the narrow ranges that differ.  The sums are small and can be kept beside a
copy, so that one that lies far away need not be read to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids in the ranges of each level, from wide to narrow; each is a multiple of the next.
WIDTHS = (1 << 18, 1 << 10)


def range_sums(table: DataFrame, key: str, width: int = WIDTHS[-1]) -> DataFrame:
    """``(range, n, one, two)``: row count and two checksums of each range of ``width`` ids."""
    values = [F.col(c) for c in sorted(table.columns)]
    # NULLs are skipped by the hash, so their places are hashed along.
    nulls = F.concat(*(F.when(v.isNull(), "1").otherwise("0") for v in values))
    one, two = F.xxhash64(nulls, *values), F.xxhash64(F.lit(1), *reversed(values), nulls)
    return table.groupBy(F.floor(F.col(key) / width).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(h.cast("decimal(20,0)")).alias(name) for h, name in ((one, "one"), (two, "two"))))


def _rolled_up(sums: DataFrame, factor: int) -> DataFrame:
    return sums.groupBy(F.floor(F.col("range") / factor).alias("range")).agg(*(F.sum(c).alias(c) for c in ("n", "one", "two")))


def _differing(one: DataFrame, two: DataFrame) -> DataFrame:
    """The ranges whose sums differ, or that only one side has."""
    each = one.unionByName(two).groupBy("range", "n", "one", "two").count()
    return each.where("count = 1").select("range").distinct()


def differing_ranges(copy: DataFrame, current: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """The narrow ranges in which two tables differ, from their :func:`range_sums`."""
    for width in widths[:-1]:
        factor = width // widths[-1]
        wide = _differing(_rolled_up(copy, factor), _rolled_up(current, factor)).withColumnRenamed("range", "wide")
        copy, current = (side.join(wide, F.floor(F.col("range") / factor).eqNullSafe(F.col("wide")), "left_semi")
                         for side in (copy, current))
    return _differing(copy, current)


def copy_changes(copy: DataFrame, current: DataFrame, key: str, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """What to ``remove`` from ``copy`` and ``add`` to it, and how many ``copies``, to make it hold the rows of ``current``.

    Rows are equal if all columns are, NULL equal to NULL.
    """
    columns = copy.columns
    ranges = differing_ranges(*(range_sums(side, key, widths[-1]) for side in (copy, current)), widths)

    def rows(side: DataFrame, sign: int) -> DataFrame:
        return (side.join(ranges, F.floor(F.col(key) / widths[-1]).eqNullSafe(F.col("range")), "left_semi")
                .select(*columns, F.lit(sign).alias("sign")))

    more = rows(current, 1).unionByName(rows(copy, -1)).groupBy(*columns).agg(F.sum("sign").alias("more")).where("more != 0")
    return more.select(F.when(F.col("more") > 0, "add").otherwise("remove").alias("change"), F.abs("more").alias("copies"), *columns)
