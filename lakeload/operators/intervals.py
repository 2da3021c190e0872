"""Joins of periods that overlap, as joins by equality.

Every period is cut into blocks of whole days whose lengths are powers of four, as few as
cover it.  Two periods overlap exactly if the later start lies in the other period, and a
day lies in one block of that period and in one block of each length altogether.  So the
starts, listed under one block of each length, meet the periods under the blocks they are cut
into: each pair once, and a period of many years has a few dozen rows rather than one a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 4


def _range(first: Column, after: Column) -> Column:
    return F.when(first < after, F.sequence(first, after - 1)).otherwise(F.array().cast("array<long>"))


def _at(level: int, blocks: Column) -> Column:
    return F.transform(blocks, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))


def _cover(first: Column, after: Column, levels: int) -> Column:
    """Blocks that make up the days from ``first`` up to, not including, ``after``."""
    parts = []
    for level in range(levels):
        size = BASE ** level
        low, high = F.ceil(first / size), F.floor(after / size)
        inner_low, inner_high = F.ceil(first / (size * BASE)) * BASE, F.floor(after / (size * BASE)) * BASE
        blocks = _range(low, high)
        if level < levels - 1:  # what a longer block covers is left to it
            blocks = F.when(inner_low < inner_high, F.concat(_range(low, inner_low), _range(inner_high, high))).otherwise(blocks)
        parts.append(_at(level, blocks))
    return F.flatten(F.array(*parts))


def overlapping_pairs(periods: DataFrame, keys: Sequence[str], owner: str, start: str, end: str) -> DataFrame:
    """Pairs of periods with equal ``keys`` and different owners that have a moment in common.

    A period runs from ``start`` up to, not including, ``end``, and without end if that is
    NULL; periods that only touch, and empty ones, overlap nothing.  Returns ``a`` and ``b``,
    structs of all columns of ``periods``, ``a`` being that of the smaller owner.  Rows with a
    NULL key, owner or start take no part.  Repeated rows each count.
    """
    row = F.struct(*periods.columns)
    known = periods.where(F.col(start).isNotNull() & F.col(owner).isNotNull()
                          & (F.col(end).isNull() | (F.col(start) < F.col(end))))
    day = F.unix_date(F.to_date(start)).cast("long")
    first, last = known.agg(F.min(day), F.max(day)).first()
    first, last = first or 0, last or 0
    levels = 1
    while BASE ** levels <= last - first:
        levels += 1
    # No start lies after the last one, so periods need no blocks beyond it.
    after = F.least(F.coalesce(F.unix_date(F.to_date(end)), F.lit(last)), F.lit(last)) - first + 1
    place = day - first
    starts = known.select(*keys, row.alias("later"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("level"), F.floor(place / BASE ** i).alias("block")) for i in range(levels)])).alias("at"))
    whole = known.select(*keys, row.alias("earlier"), F.explode(_cover(place, after, levels)).alias("at"))
    one, other = F.col("earlier"), F.col("later")
    order = F.struct(one[start], one[owner]) < F.struct(other[start], other[owner])  # equal starts meet once
    pairs = (whole.join(starts, [*keys, "at"])
             .where((one[owner] != other[owner]) & order & (one[end].isNull() | (other[start] < one[end]))))
    swapped = one[owner] > other[owner]
    return pairs.select(F.when(swapped, other).otherwise(one).alias("a"), F.when(swapped, one).otherwise(other).alias("b"))
