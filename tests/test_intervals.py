"""Overlapping periods and running totals against plain versions, over rows made up for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from lakeload.operators.intervals import overlapping_pairs
from lakeload.operators.ranking import running_totals


def test_overlaps_like_comparing_all_pairs(spark):
    rng = random.Random(3)
    day = datetime(2019, 12, 30)
    rows = []
    for i in range(260):
        start = day + timedelta(hours=6 * rng.randint(0, 3000))
        length = rng.choice([0, 6, 6, 24, 300, 24 * 400, 24 * 9000, None])
        rows.append((i, rng.choice("xyz"), rng.choice("abcd"), start, None if length is None else start + timedelta(hours=length)))
    rows += [(300, "t", "a", day, day + timedelta(1)), (301, "t", "b", day + timedelta(1), None),  # these only touch
             (302, "t", "b", day, day + timedelta(1)), (303, None, "a", day, None), (304, None, "b", day, None)]
    periods = spark.createDataFrame(rows, "id int, k string, who string, since timestamp_ntz, until timestamp_ntz")
    pairs = overlapping_pairs(periods, ["k"], "who", "since", "until")
    got = sorted((r.a.id, r.b.id) for r in pairs.collect())
    end = datetime(9999, 1, 1)
    want = sorted((p[0], q[0]) for p in rows for q in rows if p[1] and p[1] == q[1] and p[2] < q[2]
                  and max(p[3], q[3]) < min(p[4] or end, q[4] or end) and p[3] != p[4] and q[3] != q[4])
    assert got == want and len(want) > 1000
    assert "NestedLoop" not in pairs._jdf.queryExecution().toString()
    assert overlapping_pairs(periods.limit(0), ["k"], "who", "since", "until").count() == 0


def test_running_totals_over_many_ranges(spark):
    rng = random.Random(4)
    rows = [(i, None if i % 50 == 0 else Decimal(rng.randint(-500, 900)) / 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v decimal(18,2)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got, total = running_totals(df, [F.desc_nulls_last("v"), F.asc("id")], "v")
        got = sorted((r.pos, r.id, r.before) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, so_far = [], Decimal(0)
    for pos, (i, v) in enumerate(sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])), 1):
        want.append((pos, i, so_far))
        so_far += v or 0
    assert got == want and total == so_far
    assert running_totals(df.limit(0), [F.asc("id")], "v")[1] is None
