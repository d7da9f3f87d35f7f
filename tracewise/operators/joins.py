"""Join forms that keep a hot key from landing in one task.

Adaptive execution splits an oversized shuffle partition of a join into
several tasks, but for a left outer join only the left side may be split:
splitting the right side would emit a left row's NULL match more than
once.  When the right side is the one whose keys may be hot (a patient
holding a large share of all identifier rows), the left outer join is
written as an inner join, whose skewed partitions adaptive execution can
split on either side, against the right side padded with one all-NULL row
for every left key it lacks.  The padding is computed from the right
side's distinct keys, which are combined map-side, so a hot key
contributes one row per task to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_missing_keys(right: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``right`` plus one row, NULL but for ``key``, per key of ``keys`` it lacks."""
    present = right.select(key).where(F.col(key).isNotNull()).distinct()
    missing = keys.select(key).join(present, key, "left_anti")
    for field in right.schema.fields:
        if field.name != key:
            missing = missing.withColumn(field.name, F.lit(None).cast(field.dataType))
    return right.unionByName(missing.select(*right.columns))


def left_join_splittable(left: DataFrame, right: DataFrame, key: str,
                         left_keys: DataFrame | None = None) -> DataFrame:
    """Same rows as ``left.join(right, key, "left")`` for non-NULL keys of ``left``.

    ``left_keys`` holds the distinct keys of ``left`` (or a superset); pass
    the base key set when ``left`` is itself the result of earlier joins,
    so that the plan does not repeat them.
    """
    keys = left_keys if left_keys is not None else left.select(key).distinct()
    return left.join(with_missing_keys(right, keys, key), key)
