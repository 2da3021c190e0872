"""Incremental store-month totals against recounting after every batch, over rows made up for the test."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from lakeload.operators import store_months
from lakeload.operators.current import standard_lines
from lakeload.operators.store_months import apply_batches, merge_runs, totals_log

SCHEMA = ("nm_part_id string, nm_retail string, nm_process_id string, cd_store string, cd_product string, dt_sale date, "
          "nr_ticket string, nr_item int, vl_quantity_sold long, vl_gross_amount decimal(18,2), vl_discount decimal(18,2), "
          "cd_update_control string, ts_extracted timestamp_ntz")


def batches(seed):
    rng = random.Random(seed)
    rows = []
    for b in range(14):
        tenant, ts = rng.choice(["acme", "007"]), datetime(2023, 1, 1) + timedelta(days=b // 2)
        for key in rng.sample(range(60), rng.randint(1, 25)):
            values = (rng.choice([None, -1, 0, 2, 5]), rng.choice([None, Decimal("1.50"), Decimal(0), Decimal("-2.25")]))
            rows.append((f"p{b}", tenant, f"{b:02}", f" s{key % 3}", f"prod{rng.randint(0, 3)} ", date(2023, 1 + key % 2, 5) if key else None,
                         f"t{key // 6}", key % 6, *values, None, rng.choice([None, "I", "U", " d", "D"]), ts))
    return rows + rows[:7]


def recounted(rows):
    """All totals after each batch, from nothing, and the log of those that changed."""
    lines, shown, log = {}, {}, set()
    for tenant, ts, process in sorted({(r[1], r[12], r[2]) for r in rows}):
        for r in {r for r in rows if (r[1], r[12], r[2]) == (tenant, ts, process) and r[5]}:
            key = (tenant, r[3].strip(), r[5], r[6], r[7])
            lines.pop(key, None)
            if (r[11] or "I").strip().upper() != "D":
                lines[key] = r
        for place in {(tenant, r[3].strip(), r[5].year, r[5].month) for r in rows if r[5] and r[1] == tenant}:
            own = [r for k, r in lines.items() if (k[0], k[1], k[2].year, k[2].month) == place]
            sums = [sum(v) if v else None for v in ([r[i] for r in own if r[i] is not None] for i in (8, 9))]
            now = (len(own), len({r[6] for r in own}), len({r[4].strip() for r in own}), *sums, sum((r[8] or 0) < 0 for r in own))
            if now != shown.get(place, (0, 0, 0, None, None, 0)):
                log.add((tenant, ts, process, *place[1:], *now))
            shown[place] = now
    return log


def test_totals_after_every_batch(spark, tmp_root):
    for seed, cuts in ((1, [99]), (2, [3, 4, 9, 99])):
        rows, root = batches(seed), f"{tmp_root}/{seed}"
        landing = spark.createDataFrame(rows, SCHEMA)
        for cut in cuts:
            seen = landing.where(F.col("nm_process_id") < f"{cut:02}")
            assert apply_batches(spark, seen, root) > 0
            assert apply_batches(spark, seen, root) == 0  # nothing is applied twice
        got = [tuple(r) for r in totals_log(spark, root).collect()]
        assert len(got) == len(set(got)) and set(got) == recounted(rows)


def test_an_unfinished_run_is_not_read(spark, tmp_root):
    landing = spark.createDataFrame(batches(3), SCHEMA)
    apply_batches(spark, landing.where("nm_process_id < '05'"), tmp_root)
    before = sorted(map(tuple, totals_log(spark, tmp_root).collect()), key=str)
    for name in ("lines", "values", "totals"):  # as a run leaves it that stopped before its end
        spark.read.parquet(f"{tmp_root}/{name}").drop("run").write.partitionBy("vl_period").parquet(f"{tmp_root}/{name}/run=stopped")
    assert sorted(map(tuple, totals_log(spark, tmp_root).collect()), key=str) == before
    apply_batches(spark, landing, tmp_root)
    assert {tuple(r) for r in totals_log(spark, tmp_root).collect()} == recounted(batches(3))


def test_merged_runs_give_the_same_totals(spark, tmp_root):
    rows = batches(4)
    landing = spark.createDataFrame(rows, SCHEMA)
    for cut in ("04", "09"):
        apply_batches(spark, landing.where(F.col("nm_process_id") < cut), tmp_root)
    before = sorted(map(tuple, totals_log(spark, tmp_root).collect()), key=str)
    assert merge_runs(spark, tmp_root) == 2 and merge_runs(spark, tmp_root) == 1
    assert sorted(map(tuple, totals_log(spark, tmp_root).collect()), key=str) == before
    apply_batches(spark, landing, tmp_root)
    got = [tuple(r) for r in totals_log(spark, tmp_root).collect()]
    assert len(got) == len(set(got)) and set(got) == recounted(rows)


def test_lines_and_counts_are_shuffled_once_each(spark, tmp_root):
    landing = spark.createDataFrame(batches(5), SCHEMA)
    apply_batches(spark, landing, tmp_root)
    lines, values = (spark.read.parquet(f"{tmp_root}/{name}").drop("run") for name in ("lines", "values"))
    new = standard_lines(landing).withColumn("vl_period", F.lit(202301))
    for rows in (store_months._with_replaced(new, lines), store_months._counted(store_months._changes(lines), values)):
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
