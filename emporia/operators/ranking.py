"""Top-k per group that stays balanced when one group is huge.

A window partitioned by the group alone would sort a whole group in one task.
Here each group is first cut into ``salt`` slices by a hash of a tie-breaking
column; each slice keeps its own top k, and the final ranking runs over at most
``k * salt`` rows per group.  Only rows that could be in the top k survive the
first phase, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT = 64


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    salt_of: Column, rank: str = "rank", salt: int = DEFAULT_SALT) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    groups = list(groups)
    sliced = df.withColumn("_slice", F.pmod(F.hash(salt_of), F.lit(salt)))
    first = Window.partitionBy(*groups, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = survivors.withColumn(rank, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank) <= k)
