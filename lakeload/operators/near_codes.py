"""Nearest codes by edit distance, as a join by equality.

If one code turns into another by ``n`` insertions, deletions and replacements, then both
turn into a common text by deleting at most ``n`` characters each.  So every code is listed under
all texts that such deletions leave, and only codes that share one are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _one_less(text: Column) -> Column:
    """The texts that deleting one character leaves."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))).otherwise(F.array().cast("array<string>"))


def deletions(text: Column, most: int) -> Column:
    """The text and all that deleting up to ``most`` characters leaves."""
    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, _one_less)))
        found = F.array_union(found, last)
    return found


def nearest_codes(unknown: DataFrame, known: DataFrame, keys: Sequence[str], most: int = 2) -> DataFrame:
    """Each ``code`` of ``unknown`` with the codes of ``known`` at its smallest distance.

    Both have ``keys`` (equal, NULLs too) and ``code``, each distinct.  Leading zeros don't count.
    Ties all appear.  A code with none within ``most`` edits has one row, with ``suggestion`` and
    ``distance`` NULL.
    """
    bare = F.regexp_replace("code", "^0+", "")
    group = F.struct(*keys).alias("group")

    def listed(codes: DataFrame, name: str) -> DataFrame:
        return codes.select(group, F.struct("code", bare.alias("bare")).alias(name), F.explode(deletions(bare, most)).alias("left"))

    pairs = (listed(unknown, "u").join(listed(known, "k"), ["left", "group"]).select("group", "u", "k").distinct()
             .select("group", F.col("u.code").alias("code"), F.col("k.code").alias("suggestion"),
                     F.levenshtein("u.bare", "k.bare").alias("distance"))
             .where(F.col("distance") <= most))
    best = F.min("distance").over(Window.partitionBy("group", "code"))
    near = pairs.withColumn("best", best).where("distance = best").drop("best")
    return (unknown.withColumn("group", group).join(near, ["group", "code"], "left").drop("group")
            .select(*unknown.columns, "suggestion", "distance"))
