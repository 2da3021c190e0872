"""Attribute shapes, near codes and bursts against plain versions, over rows made up for the tests."""

import json
import random
from datetime import datetime, timedelta

from lakeload.operators.near_codes import nearest_codes
from lakeload.queries.profiles import attribute_shapes, bursts, json_shapes


def shapes(value, path=""):
    """All (path, type) in a parsed JSON value."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    out = {(path, kinds.get(type(value), "number"))}
    inner = value.items() if isinstance(value, dict) else [("*", v) for v in value] if isinstance(value, list) else []
    return out.union(*[shapes(v, f"{path}/{k}") for k, v in inner])


def by_hand(rows):
    found = {}
    for tenant, text, part in rows:
        if text is None:
            continue
        try:
            types = shapes(json.loads(text))
        except ValueError:
            types = {("", "invalid")}
        for path, kind in types:
            found.setdefault((tenant, path, kind), []).append(part)
    return sorted((*k, len(v), min(v), max(v)) for k, v in found.items())


def test_shapes_of_odd_texts(spark):
    texts = ['{"a": 1, "b": {"c": [1, "x", null, {"d": true}]}}', '{"b":{"c":[]},"a":"1"}', '{"a": 1.5e3}', "", "{", '{"a": 1} x', "1, 2",
             "null", "[]", "{}", '"text"', " 7 ", '{"A b": {"a/b": -1}}', None, '{"a": 12345678901234567890}', "[[[[[0]]]]]", '{"a": {}}']
    rows = [(t, x, f"2023010{i % 7}") for i, x in enumerate(texts * 2) for t in ("acme", "007")[:1 + i % 2]]
    got = json_shapes(spark.createDataFrame(rows, "nm_retail string, js string, part string"), "js", ["nm_retail"], "part")
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_attribute_shapes(spark, sf):
    rows = spark.read.parquet(f"{sf}/sellout_landing.parquet").select("nm_retail", "ds_attributes", "nm_part_id").collect()
    assert sorted(map(tuple, attribute_shapes(spark, sf).collect())) == by_hand(rows)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_codes_like_comparing_all(spark):
    rng = random.Random(9)
    unknown, known = ({(k, "".join(rng.choices("0123a", k=rng.randint(0, 7)))) for k in ("x", None) for _ in range(90)} for _ in range(2))
    for most in (0, 1, 2):
        got = nearest_codes(*(spark.createDataFrame(sorted(c, key=str), "k string, code string") for c in (unknown, known)), ["k"], most)
        want = []
        for k, code in unknown:
            near = [(distance(code.lstrip("0"), c.lstrip("0")), c) for g, c in known if g == k]
            best = min(near)[0]
            want += [(k, code, c, d) for d, c in near if d == best] if best <= most else [(k, code, None, None)]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_bursts_end_after_longer_gaps(spark):
    start, hours = datetime(2023, 5, 1), [0, 6, 6, 12.5, 18.5, 24.6, 40]
    rows = [(t, start + timedelta(hours=h), h == 6) for t in ("acme", None) for h in hours] + [("acme", start + timedelta(hours=40, microseconds=1), True)]
    rows += [("7", start, False), ("7", None, True)]
    got = bursts(spark.createDataFrame(rows, "tenant string, run_time timestamp_ntz, failed boolean").repartition(3)).collect()
    times = {t: [((r.burst_start - start) / timedelta(hours=1), r.n_messages, r.n_failures)
                 for r in sorted(got, key=lambda r: r.burst_start) if r.tenant == t] for t in ("acme", None, "7")}
    assert times[None] == [(0, 3, 2), (12.5, 2, 0), (24.6, 1, 0), (40, 1, 0)]
    assert times["acme"] == [*times[None][:3], (40, 2, 1)] and times["7"] == [(0, 1, 0)]


def test_bursts_of_many_messages(spark):
    rng = random.Random(2)
    start, limit = datetime(1969, 12, 31), timedelta(minutes=90)
    times = sorted(start + timedelta(seconds=rng.randint(0, 1_500_000)) for _ in range(300))
    want = []
    for time in times:
        if want and time - want[-1][1] <= limit:
            want[-1] = (want[-1][0], time, want[-1][2] + 1)
        else:
            want.append((time, time, 1))
    rows = spark.createDataFrame([("acme", t, None) for t in times], "tenant string, run_time timestamp_ntz, failed boolean")
    got = bursts(rows.repartition(4), "90 minutes").select("burst_start", "burst_end", "n_messages", "n_failures").collect()
    assert sorted(map(tuple, got)) == [(*w, 0) for w in want] and len(want) > 10
