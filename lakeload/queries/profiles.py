"""What tenants send: shapes of the line attributes, unknown codes, products on many lines, bursts of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.operators.near_codes import nearest_codes
from lakeload.queries.common import table
from lakeload.queries.status import parse_status
from lakeload.session import fresh_dir, job_session

# ---------------------------------------------------------------- attribute shapes

_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_shapes(rows: DataFrame, text: str, keys: list[str], seen: str) -> DataFrame:
    """Every path and value type in JSON texts: rows that have it, and the least and greatest ``seen``.

    A path names the keys that lead to a value, each after a ``/``; elements of an array are
    ``/*``.  A text that is no valid JSON has the type ``invalid`` under the empty path.  Equal
    texts are parsed once.  Each round takes one more level of nesting out of the values and
    stores it, until none is left.
    """
    spark = job_session(rows.sparkSession)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of a repeated key counts
    root = fresh_dir(spark, "json-levels")
    (rows.where(F.col(text).isNotNull()).groupBy(*keys, F.col(text).alias("text"))
     .agg(F.count(F.lit(1)).alias("n_rows"), F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"))
     .write.parquet(f"{root}/texts"))
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("text"), F.lit("]")))  # finds text after the value, too
    carried = [*keys, "id", "n_rows", "first_seen", "last_seen"]
    nodes = (spark.read.parquet(f"{root}/texts").withColumns({"id": F.md5("text"), "whole": whole})
             .select(*carried, F.lit("").alias("path"), F.when(
                 F.try_variant_get("whole", "$[0]", "variant").isNotNull() & F.try_variant_get("whole", "$[1]", "variant").isNull(),
                 F.try_variant_get("whole", "$[0]", "variant")).alias("value")))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.coalesce(F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])[kind], F.lit("number"))
    levels = []
    while not levels or not levels[-1].where("type IN ('object', 'array')").isEmpty():
        path = f"{root}/level-{len(levels)}"
        if levels:
            parents = levels[-1].where("type IN ('object', 'array')").withColumnRenamed("value", "parent")
            inner = parents.lateralJoin(spark.tvf.variant_explode(F.col("parent").outer()))
            nodes = inner.select(*carried, F.concat("path", F.lit("/"), F.coalesce("key", F.lit("*"))).alias("path"), "value")
        nodes.withColumn("type", F.when(F.col("value").isNull(), "invalid").otherwise(named)).write.parquet(path)
        levels.append(spark.read.parquet(path))
    found = levels[0].drop("value")
    for level in levels[1:]:
        found = found.unionByName(level.drop("value"))
    return (found.distinct().groupBy(*keys, "path", "type")
            .agg(F.sum("n_rows").alias("n_rows"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))


def attribute_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths and value types in each tenant's line attributes, and the delivery days they came with."""
    found = json_shapes(table(spark, data_dir, "sellout_landing"), "ds_attributes", ["nm_retail"], "nm_part_id")
    return found.select("nm_retail", "path", "type", "n_rows", F.col("first_seen").alias("first_part"), F.col("last_seen").alias("last_part"))


# ---------------------------------------------------------------- unknown codes


def unknown_code_suggestions(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """The nearest master codes of each landed product or store code that the masters don't hold."""
    landing = table(spark, data_dir, "sellout_landing")
    none = F.lit(None).cast("string").alias("nm_retail")

    def landed(kind: str, tenant, code: str) -> DataFrame:
        return (landing.groupBy(tenant, F.trim(code).alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(kind).alias("kind"), "nm_retail", "code", "n_rows"))

    masters = (table(spark, data_dir, "products").select(F.lit("product").alias("kind"), none, F.col("cd_product").alias("code"))
               .union(table(spark, data_dir, "stores").select(F.lit("store"), "nm_retail", "cd_store")).distinct())
    codes = landed("product", none, "cd_product").unionByName(landed("store", F.col("nm_retail"), "cd_store"))
    same = [codes[c].eqNullSafe(masters[c]) for c in ("kind", "nm_retail", "code")]
    unknown = codes.join(masters, same, "left_anti")
    return nearest_codes(unknown, masters, ["kind", "nm_retail"], most).select(
        "kind", "nm_retail", "code", "suggestion", "distance", "n_rows")


UNKNOWN_CODE_SUGGESTIONS_SQL = """
WITH masters AS (SELECT DISTINCT 'product' AS kind, NULL AS nm_retail, cd_product AS code FROM products
                 UNION SELECT 'store', nm_retail, cd_store FROM stores),
codes AS (SELECT 'product' AS kind, NULL AS nm_retail, trim(cd_product) AS code, count(*) AS n_rows FROM sellout_landing GROUP BY 3
          UNION ALL SELECT 'store', nm_retail, trim(cd_store), count(*) FROM sellout_landing GROUP BY 2, 3),
unknown AS (SELECT * FROM codes c WHERE NOT EXISTS (SELECT 1 FROM masters m WHERE m.kind = c.kind AND m.code = c.code
                                                    AND m.nm_retail IS NOT DISTINCT FROM c.nm_retail)),
pairs AS (SELECT u.kind, u.nm_retail, u.code, m.code AS suggestion,
                 CAST(levenshtein(ltrim(u.code, '0'), ltrim(m.code, '0')) AS INT) AS distance
          FROM unknown u JOIN masters m ON m.kind = u.kind AND m.nm_retail IS NOT DISTINCT FROM u.nm_retail),
near AS (SELECT * FROM pairs WHERE distance <= 2
         QUALIFY distance = min(distance) OVER (PARTITION BY kind, nm_retail, code))
SELECT u.kind, u.nm_retail, u.code, n.suggestion, n.distance, u.n_rows
FROM unknown u LEFT JOIN near n ON n.kind = u.kind AND n.code = u.code AND n.nm_retail IS NOT DISTINCT FROM u.nm_retail
"""

# ---------------------------------------------------------------- frequent products


def frequent_products(spark: SparkSession, data_dir: str, least: str = "0.01") -> DataFrame:
    """Products on at least a given share of all landed lines."""
    counts = table(spark, data_dir, "sellout_landing").groupBy(F.trim("cd_product").alias("cd_product")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = table(spark, data_dir, "sellout_landing").count()
    limit = F.lit(total).cast("decimal(20,0)") * F.lit(least).cast("decimal(10,8)")
    return counts.where(F.col("n_rows") >= limit).select("cd_product", "n_rows", (F.col("n_rows") / total).alias("share"))


FREQUENT_PRODUCTS_SQL = """
SELECT trim(cd_product) AS cd_product, count(*) AS n_rows, count(*) / (SELECT count(*) FROM sellout_landing) AS share
FROM sellout_landing GROUP BY 1 HAVING count(*) * 100 >= (SELECT count(*) FROM sellout_landing)
"""

# ---------------------------------------------------------------- bursts of runs


def bursts(messages: DataFrame, gap: str = "6 hours") -> DataFrame:
    """Runs of messages of one tenant, each at most ``gap`` after the one before.

    ``messages`` has ``tenant``, ``run_time`` and ``failed``; those without a time take no part.
    Messages within one span of length ``gap`` always belong together, so they are summed up
    first, before the shuffle; only one row for each span in use is then put in order.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    length = F.timestamp_diff("MICROSECOND", epoch, epoch + F.expr(f"INTERVAL {gap}"))
    spans = (messages.filter("run_time IS NOT NULL")
             .groupBy("tenant", F.floor(F.timestamp_diff("MICROSECOND", epoch, "run_time") / length).alias("span"))
             .agg(F.min("run_time").alias("first"), F.max("run_time").alias("last"),
                  F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed")))
    in_order = Window.partitionBy("tenant").orderBy("span")
    apart = F.coalesce(F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), "first") > length, F.lit(True))
    return (spans.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(in_order))
            .groupBy("tenant", "burst").agg(
                F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                F.sum("n").alias("n_messages"), F.sum("n_failed").alias("n_failures"))
            .drop("burst"))


def status_bursts(spark: SparkSession, data_dir: str, gap: str = "6 hours") -> DataFrame:
    """Each tenant's reported runs, grouped into bursts close in time."""
    distinct = table(spark, data_dir, "run_status").dropDuplicates(["ds_topic", "ds_value"])
    parsed = parse_status(distinct).where("parse_ok")
    return bursts(parsed.select("tenant", "run_time", (F.col("ds_topic") == "etl-status-error").alias("failed")), gap)
