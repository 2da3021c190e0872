"""A uniform shuffle of documents into shards of exact size.

How many rows each partition sends to each shard is drawn first: a communication matrix whose
rows add up to the partitions and whose columns add up to the shards.  Drawn from the
multivariate hypergeometric distribution, it is what a uniform shuffle of all rows would give.
Each partition then permutes its rows and hands them to the shards by those counts; after the
exchange each shard permutes what it received.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import fresh_dir

#: Rows that are put in order together; a shard is the union of many such runs.
RUN_ROWS = 20_000
_PLACE_BITS = 33  # monotonically_increasing_id() holds the partition above this bit, the row below


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items, taken from ``good`` and ``bad`` ones, are good.

    Inverts the exact distribution around its mode, so that any number of items will do; what
    lies over 40 standard deviations away is left out.
    """
    least, most = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if least == most:
        return least
    mode = min(most, max(least, (drawn + 1) * (good + 1) // (total + 2)))
    spread = int(40 * np.sqrt(drawn * (good / total) * (bad / total)) + 40)
    k = np.arange(max(least, mode - spread), min(most, mode + spread) + 1, dtype=np.float64)
    step = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    chance = np.concatenate([[0.0], np.cumsum(step)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(k[min(len(k) - 1, np.searchsorted(chance, rng.random() * chance[-1], "right"))])


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; both lists hold exact sizes of equal sum."""
    rng, left = np.random.default_rng(seed), list(shards)
    matrix = np.zeros((len(partitions), len(shards)), np.int64)
    for i, rows in enumerate(partitions):
        total = sum(left)
        for j, room in enumerate(left):
            total -= room
            matrix[i, j] = hypergeometric(room, total, rows, rng)
            rows -= int(matrix[i, j])
            left[j] -= int(matrix[i, j])
    return matrix


@lru_cache(maxsize=2)
def _permuted(partition: int, counts: tuple[int, ...], seed: int) -> np.ndarray:
    """The shard of each row of a partition."""
    shards = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return np.random.default_rng([seed, partition]).permutation(shards)


def _shard_of(seed: int):
    def run(places: pa.Array, counts: pa.Array) -> pa.Array:
        place = places.to_numpy()
        partition, row = place >> _PLACE_BITS, place & ((1 << _PLACE_BITS) - 1)
        shard = np.empty(len(place), np.int32)
        for p in np.unique(partition):
            at = np.flatnonzero(partition == p)
            shard[at] = _permuted(int(p), tuple(counts[int(at[0])].as_py()), seed)[row[at]]
        return pa.array(shard)
    return run


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 12, run_rows: int = RUN_ROWS) -> DataFrame:
    """All rows of ``docs`` in random order over ``shards`` shards whose sizes differ by one at most.

    Returns every column of ``docs`` and, in front, ``shard`` from 0 and ``slot``, the row's
    place in its shard, from 0 without gaps.  Columns of ``docs`` with these names are left out.
    Each row counts for itself, whether it repeats another or holds nulls, so equal rows may
    part.  The first shards take the rows that are left over; with fewer rows than shards the
    last ones stay empty.  The rows are stored once, so that a repeated task meets them in the
    same order and draws the same places.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    path = fresh_dir(spark, "rows-to-shuffle")
    docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("place")).write.parquet(path)
    rows = spark.read.schema("place long").parquet(path)
    partition = F.shiftright("place", _PLACE_BITS)
    sizes = sorted(map(tuple, rows.groupBy(partition.alias("part")).agg(F.count("*").alias("n")).collect()))
    total = sum(n for _, n in sizes)
    quota = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], quota, seed)
    # As an Arrow table its size is known, so that Spark joins the rows to it without moving them.
    sent = spark.createDataFrame(pa.table({"part": pa.array([p for p, _ in sizes], pa.int64()),
                                           "counts": pa.array(matrix.tolist(), pa.list_(pa.int64()))}))
    runs = max(quota) // run_rows + 1

    def placed(table: DataFrame) -> DataFrame:
        """``table`` with each row's shard, its random draw and the run of draws it falls into."""
        return (table.withColumn("part", partition).join(sent, "part")
                .withColumn("shard", F.arrow_udf(_shard_of(seed), "int")("place", "counts"))
                .withColumn("draw", F.xxhash64(F.lit(seed), "place"))
                .withColumn("run", F.pmod("draw", F.lit(runs))).drop("part", "counts"))

    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed(rows).groupBy("shard", "run").agg(F.count("*").alias("n"))
              .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    nth = F.row_number().over(Window.partitionBy("shard", "run").orderBy("draw", "place"))
    return (placed(spark.read.parquet(path)).withColumn("nth", nth).join(starts, ["shard", "run"])
            .select("shard", (F.col("start") + F.col("nth") - 1).alias("slot"), "row.*"))
