"""List prices as periods: one price table per tenant, and tenants' prices side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.params import sql_literal
from lakeload.operators.intervals import overlapping_pairs
from lakeload.operators.tables import quote_ident
from lakeload.plans.runner import RunSettings, run_job
from lakeload.queries.common import table
from lakeload.session import fresh_dir

PERIOD_COLUMNS = ["nm_retail", "cd_product", "valid_from", "valid_to", "list_price", "price_type"]


def price_periods(prices: DataFrame) -> DataFrame:
    """Each list price with the time it is valid for: until the next one of its tenant and product.

    Of several prices for one moment the one with the greatest id stands.
    """
    moment = ["nm_retail", "cd_product", "ts_effective_from"]
    stands = prices.groupBy(*moment).agg(F.max_by(F.struct("vl_list_price", "cd_price_type"), "price_id").alias("p"))
    following = F.lead("ts_effective_from").over(Window.partitionBy("nm_retail", "cd_product").orderBy("ts_effective_from"))
    return stands.select("nm_retail", "cd_product", F.col("ts_effective_from").alias("valid_from"), following.alias("valid_to"),
                         F.col("p.vl_list_price").alias("list_price"), F.upper("p.cd_price_type").alias("price_type"))


PRICE_PERIODS_SQL = """
price_periods AS (
  SELECT nm_retail, cd_product, ts_effective_from AS valid_from,
         lead(ts_effective_from) OVER (PARTITION BY nm_retail, cd_product ORDER BY ts_effective_from) AS valid_to,
         vl_list_price AS list_price, upper(cd_price_type) AS price_type
  FROM (SELECT *, row_number() OVER (PARTITION BY nm_retail, cd_product, ts_effective_from ORDER BY price_id DESC) AS nth
        FROM price_lists) WHERE nth = 1)
"""

_CREATE = """CREATE TABLE IF NOT EXISTS {name} (cd_product STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,
    list_price DECIMAL(18,2), price_type STRING) USING parquet LOCATION {location}"""

_FILL = """
INSERT OVERWRITE TABLE {name}
SELECT cd_product, ts_effective_from,
       lead(ts_effective_from) OVER (PARTITION BY cd_product ORDER BY ts_effective_from), p.vl_list_price, upper(p.cd_price_type)
FROM (SELECT cd_product, ts_effective_from, max_by(struct(vl_list_price, cd_price_type), price_id) AS p
      FROM price_lists WHERE nm_retail = {tenant} GROUP BY cd_product, ts_effective_from)
"""


def load_price_tables(spark: SparkSession, prices_path: str, tenants: list[tuple[str, str]], root: str) -> DataFrame:
    """One job that creates and fills a price table for each (tenant, folder) while it loads, then reads them all.

    The tables lie in ``root/<folder>``.  A table that exists is attached and its rows are
    replaced, so running the job again leaves the same rows.
    """
    if not tenants:
        return price_periods(spark.read.parquet(prices_path)).limit(0)
    run = "".join(c if c.isalnum() else "_" for c in root.rstrip("/").split("/")[-3])
    loads = [{"source": "local", "method": "read", "format": "parquet", "pathFiles": prices_path, "tempView": "price_lists"}]
    reads = []
    for i, (tenant, folder) in enumerate(tenants):
        name = quote_ident(f"prices_{run}_{i}")
        for text in (_CREATE, _FILL):
            loads.append({"source": "local", "method": "query", "sql": text.format(
                name=name, location=sql_literal(f"{root}/{folder}"), tenant=sql_literal(tenant))})
        reads.append(f"SELECT {sql_literal(tenant)} AS nm_retail, * FROM {name}")
    spec = {"load": loads, "transform": [{"sourceQuery": "local", "sql": " UNION ALL ".join(reads), "tempView": "prices"}], "output": []}
    return run_job(spark, spec, settings=RunSettings(), name="tenant_price_tables").session.table("prices")


def tenant_price_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of price periods for each tenant with list prices, in the tenant's own folder."""
    folders = table(spark, data_dir, "retailers").select("nm_retail", F.coalesce("nm_tenant_folder", "nm_retail").alias("folder"))
    # Tenants are a short, fixed list.
    tenants = (table(spark, data_dir, "price_lists").select("nm_retail").distinct().join(folders, "nm_retail", "left")
               .select("nm_retail", F.coalesce("folder", "nm_retail")).orderBy("nm_retail").collect())
    return load_price_tables(spark, f"{data_dir}/price_lists.parquet", list(map(tuple, tenants)),
                             f"{fresh_dir(spark, 'tenant_price_tables')}/tables/prices")


TENANT_PRICE_TABLES_SQL = f"WITH {PRICE_PERIODS_SQL} SELECT * FROM price_periods"


def price_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which two tenants list the same product, with both prices."""
    pairs = overlapping_pairs(price_periods(table(spark, data_dir, "price_lists")), ["cd_product"], "nm_retail",
                              "valid_from", "valid_to")
    return pairs.select("a.cd_product", F.col("a.nm_retail").alias("nm_retail_a"), F.col("b.nm_retail").alias("nm_retail_b"),
                        F.greatest("a.valid_from", "b.valid_from").alias("overlap_from"),
                        F.least("a.valid_to", "b.valid_to").alias("overlap_to"),
                        F.col("a.list_price").alias("price_a"), F.col("b.list_price").alias("price_b"))


PRICE_PERIOD_OVERLAPS_SQL = f"""
WITH {PRICE_PERIODS_SQL}
SELECT a.cd_product, a.nm_retail AS nm_retail_a, b.nm_retail AS nm_retail_b, greatest(a.valid_from, b.valid_from) AS overlap_from,
       least(a.valid_to, b.valid_to) AS overlap_to, a.list_price AS price_a, b.list_price AS price_b
FROM price_periods a JOIN price_periods b ON a.cd_product = b.cd_product AND a.nm_retail < b.nm_retail
  AND (b.valid_to IS NULL OR a.valid_from < b.valid_to) AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
"""
