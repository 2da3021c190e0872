"""Bucketed merges, kept totals and reach sketches over the tables, against counting afresh."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lakeload.operators import bucketed
from lakeload.operators.current import latest_per_key, standard_lines, with_period
from lakeload.queries import upkeep
from lakeload.session import fresh_dir

from .conftest import duckdb_rows


def lines(spark, rows):
    return spark.createDataFrame([("p", "acme", p, "s1", "x", d, t, 1, 1, None, None, c, datetime(2023, 1, 1)) for p, d, t, c in rows],
                                 "nm_part_id string, nm_retail string, nm_process_id string, cd_store string, cd_product string, "
                                 "dt_sale date, nr_ticket string, nr_item int, vl_quantity_sold long, vl_gross_amount decimal(18,2), "
                                 "vl_discount decimal(18,2), cd_update_control string, ts_extracted timestamp_ntz")


def test_a_merge_moves_no_row_of_the_table_and_empties_months(spark):
    path = f"{fresh_dir(spark, 'bucketed')}/lines"
    name = f"bucketed_{path.rsplit('-', 1)[-1].split('/')[0]}"
    may, june, july = (date(2023, m, 1) for m in (5, 6, 7))
    bucketed.create(spark, lines(spark, [("1", may, "a", "I"), ("1", june, "b", "I"), ("1", june, "c", "I")]), name, path, 4)
    batch = lines(spark, [("2", may, "a", "D"), ("2", june, "b", "U"), ("2", july, "d", "I"), ("2", july, "e", "D")])
    changes = with_period(latest_per_key(standard_lines(batch), keep_deletes=True)).checkpoint()
    plan = bucketed.merged(spark.table(name), changes, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    for _ in range(2):
        bucketed.merge(spark, batch, name, path, 4)
        got = sorted((r.dt_sale, r.nr_ticket, r.nm_process_id) for r in spark.table(name).collect())
        assert got == [(june, "b", "2"), (june, "c", "1"), (july, "d", "2")]


def test_buckets_keep_their_size_as_the_table_grows(spark, sf, monkeypatch):
    assert [bucketed.bucket_count(spark.range(n), lines_per_bucket=100) for n in (0, 800, 801, 8000)] == [8, 8, 9, 80]
    counted = []
    monkeypatch.setattr(bucketed, "bucket_count", lambda landing: counted.append(landing.count()) or 11)
    monkeypatch.setattr(bucketed, "merge", lambda spark, later, name, path, buckets: counted.append(buckets))
    upkeep.current_lines_bucketed(spark, sf)
    assert counted == [spark.read.parquet(f"{sf}/sellout_landing.parquet").count(), 11]


EXACT_REACH_SQL = """
WITH channels AS (SELECT nm_retail, trim(cd_store) AS cd_store, arg_min(nm_channel, store_id) AS nm_channel FROM stores GROUP BY 1, 2),
lines AS (SELECT l.nm_retail, year(dt_sale) * 100 + month(dt_sale) AS m, coalesce(nm_channel, 'unknown') AS c,
                 (l.nm_retail, trim(l.cd_store), dt_sale, nr_ticket) AS ticket, trim(cd_product) AS product
          FROM sellout_landing l LEFT JOIN channels s ON s.nm_retail = l.nm_retail AND s.cd_store = trim(l.cd_store)
          WHERE dt_sale IS NOT NULL)
SELECT nm_retail, m // 100, m % 100, c, count(DISTINCT ticket), count(DISTINCT product) FROM lines GROUP BY CUBE (nm_retail, m, c)
"""


def test_reach_within_five_percent(spark, sf01):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in upkeep.ticket_reach_cube(spark, sf01).collect()}
    want = {r[:4]: r[4:] for r in duckdb_rows(sf01, EXACT_REACH_SQL)}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for k in got for g, w in zip(got[k], want[k], strict=True))


def test_adding_days_one_by_one_gives_the_same_reach(spark, sf, tmp_root):
    landing, stores = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("sellout_landing", "stores"))
    days = [r[0] for r in landing.select("nm_part_id").distinct().orderBy("nm_part_id").limit(4).collect()]
    for day in [*days, days[0]]:
        upkeep.add_daily_reach(landing.where(F.col("nm_part_id") == day), stores, f"{tmp_root}/one")
    upkeep.add_daily_reach(landing.where(F.col("nm_part_id").isin(days)), stores, f"{tmp_root}/all")
    one, together = ({tuple(r)[:4]: tuple(r)[4:] for r in upkeep.reach_cube(spark.read.parquet(f"{tmp_root}/{x}")).collect()}
                     for x in ("one", "all"))
    assert one == together
