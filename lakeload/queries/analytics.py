"""Sell-out analytics over current lines: totals, rankings, windows, cross-tabs.

Every job starts from :func:`lakeload.queries.common.current` (one shuffle on the line
key) and aggregates with partial, map-side combining before its own shuffle.  Small
master tables (stores, products, retailers) are joined with Spark's size-checked
join selection, which broadcasts them while they stay under the broadcast threshold
and shuffles otherwise.  Windows partition by store or ticket, or run over
already-aggregated rows, so no window holds a whole tenant's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import month_of, year_of
from lakeload.operators.ranking import running_totals
from lakeload.queries.common import CURRENT_LINES_SQL, current, table
from lakeload.session import fresh_dir

# ---------------------------------------------------------------- store month totals


def store_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct tickets and products, quantity, amount and returns per store-month."""
    lines = current(spark, data_dir)
    return (lines.groupBy("nm_retail", "cd_store", year_of("dt_sale").alias("vl_year"),
                          month_of("dt_sale").alias("vl_month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("nr_ticket").alias("n_tickets"),
                 F.count_distinct("cd_product").alias("n_products"),
                 F.sum("vl_quantity_sold").alias("quantity"),
                 F.sum("vl_gross_amount").alias("amount"),
                 F.count_if(F.col("vl_quantity_sold") < 0).alias("returns")))


STORE_MONTH_TOTALS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT nm_retail, cd_store, CAST(year(dt_sale) AS INT) AS vl_year,
       CAST(month(dt_sale) AS INT) AS vl_month, count(*) AS n_lines,
       count(DISTINCT nr_ticket) AS n_tickets, count(DISTINCT cd_product) AS n_products,
       CAST(sum(vl_quantity_sold) AS BIGINT) AS quantity,
       CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE vl_quantity_sold < 0) AS returns
FROM current_lines GROUP BY 1, 2, 3, 4
"""

# ---------------------------------------------------------------- category rollup


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount by category and subcategory, with category subtotals and a yearly total.

    Lines are summed per year and product before they meet the product master, so a
    product on a tenth of all lines joins as one row a year.
    """
    sums = (current(spark, data_dir).groupBy(year_of("dt_sale").alias("vl_year"), "cd_product")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("vl_gross_amount").alias("amount")))
    products = table(spark, data_dir, "products").select("cd_product", "nm_category", "nm_subcategory")
    rolled = (sums.join(products, "cd_product").rollup("vl_year", "nm_category", "nm_subcategory")
              .agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
                   F.grouping("vl_year").alias("gy"), F.grouping("nm_category").alias("gc"),
                   F.grouping("nm_subcategory").alias("gs")))
    return (rolled.where(F.col("gy") == 0)
            .select("vl_year", "nm_category", "nm_subcategory",
                    (F.lit(2) - F.col("gc") - F.col("gs")).cast("int").alias("level"),
                    "n_lines", "amount"))


CATEGORY_ROLLUP_SQL = "WITH " + CURRENT_LINES_SQL + """
, joined AS (
  SELECT CAST(year(c.dt_sale) AS INT) AS vl_year, p.nm_category, p.nm_subcategory,
         c.vl_gross_amount
  FROM current_lines c JOIN products p ON c.cd_product = p.cd_product
)
SELECT vl_year, nm_category, nm_subcategory, 2 AS level, count(*) AS n_lines,
       CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
FROM joined GROUP BY 1, 2, 3
UNION ALL
SELECT vl_year, nm_category, NULL, 1, count(*), CAST(sum(vl_gross_amount) AS DECIMAL(28,2))
FROM joined GROUP BY 1, 2
UNION ALL
SELECT vl_year, NULL, NULL, 0, count(*), CAST(sum(vl_gross_amount) AS DECIMAL(28,2))
FROM joined GROUP BY 1
"""

# ---------------------------------------------------------------- channel pivot

CHANNELS = ["physical", "online", "marketplace"]


def channel_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant-month amount, one column per store channel; lines are summed per store first."""
    stores = table(spark, data_dir, "stores").select("nm_retail", "cd_store", "nm_channel")
    sums = (current(spark, data_dir)
            .groupBy("nm_retail", "cd_store", year_of("dt_sale").alias("vl_year"), month_of("dt_sale").alias("vl_month"))
            .agg(F.sum("vl_gross_amount").alias("amount")))
    return (sums.join(stores, ["nm_retail", "cd_store"]).groupBy("nm_retail", "vl_year", "vl_month")
            .pivot("nm_channel", CHANNELS).agg(F.sum("amount").cast("decimal(28,2)")))


CHANNEL_MONTH_PIVOT_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT c.nm_retail, CAST(year(c.dt_sale) AS INT) AS vl_year,
       CAST(month(c.dt_sale) AS INT) AS vl_month,
       CAST(sum(c.vl_gross_amount) FILTER (WHERE s.nm_channel = 'physical') AS DECIMAL(28,2)) AS physical,
       CAST(sum(c.vl_gross_amount) FILTER (WHERE s.nm_channel = 'online') AS DECIMAL(28,2)) AS online,
       CAST(sum(c.vl_gross_amount) FILTER (WHERE s.nm_channel = 'marketplace') AS DECIMAL(28,2)) AS marketplace
FROM current_lines c JOIN stores s ON c.nm_retail = s.nm_retail AND c.cd_store = s.cd_store
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- top products


def top_products_per_tenant(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Products ranked by quantity within each tenant (dense rank), ranks up to ``k``.

    The rank filter lets Spark cut each window group to its top rows before the
    shuffle (window group limit), so a large tenant never ships all its products.
    """
    qty = (current(spark, data_dir).groupBy("nm_retail", "cd_product")
           .agg(F.sum("vl_quantity_sold").alias("quantity"))
           .where(F.col("quantity").isNotNull()))
    w = Window.partitionBy("nm_retail").orderBy(F.col("quantity").desc())
    return (qty.withColumn("rnk", F.dense_rank().over(w).cast("int"))
            .where(F.col("rnk") <= k))


TOP_PRODUCTS_PER_TENANT_SQL = "WITH " + CURRENT_LINES_SQL + """
, q AS (
  SELECT nm_retail, cd_product, CAST(sum(vl_quantity_sold) AS BIGINT) AS quantity
  FROM current_lines GROUP BY 1, 2 HAVING sum(vl_quantity_sold) IS NOT NULL
)
SELECT * FROM (
  SELECT nm_retail, cd_product, quantity,
         CAST(dense_rank() OVER (PARTITION BY nm_retail ORDER BY quantity DESC) AS INT) AS rnk
  FROM q
) WHERE rnk <= 10
"""

# ---------------------------------------------------------------- moving average


def store_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store amount and its trailing seven-calendar-day mean over days with lines."""
    daily = (current(spark, data_dir).groupBy("nm_retail", "cd_store", "dt_sale")
             .agg(F.coalesce(F.sum("vl_gross_amount"), F.lit(0)).alias("day_amount")))
    w = (Window.partitionBy("nm_retail", "cd_store").orderBy(F.unix_date("dt_sale"))
         .rangeBetween(-6, 0))
    return daily.withColumn("avg_7d", F.avg(F.col("day_amount").cast("double")).over(w))


STORE_MOVING_AVERAGE_SQL = "WITH " + CURRENT_LINES_SQL + """
, daily AS (
  SELECT nm_retail, cd_store, dt_sale,
         CAST(coalesce(sum(vl_gross_amount), 0) AS DECIMAL(28,2)) AS day_amount
  FROM current_lines GROUP BY 1, 2, 3
)
SELECT a.nm_retail, a.cd_store, a.dt_sale, a.day_amount,
       (SELECT avg(CAST(b.day_amount AS DOUBLE)) FROM daily b
        WHERE b.nm_retail = a.nm_retail AND b.cd_store = a.cd_store
          AND b.dt_sale BETWEEN a.dt_sale - INTERVAL 6 DAY AND a.dt_sale) AS avg_7d
FROM daily a
"""

# ---------------------------------------------------------------- month over month


def tenant_month_totals(lines: DataFrame) -> DataFrame:
    """Lines, quantity and amount per tenant and sale month."""
    return (lines.groupBy("nm_retail", year_of("dt_sale").alias("vl_year"),
                          month_of("dt_sale").alias("vl_month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("vl_quantity_sold").alias("quantity"),
                 F.sum("vl_gross_amount").alias("amount")))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant monthly amount with the previous available month's amount and the change."""
    monthly = tenant_month_totals(current(spark, data_dir)).drop("n_lines", "quantity")
    w = Window.partitionBy("nm_retail").orderBy("vl_year", "vl_month")
    prev = F.lag("amount").over(w)
    out = monthly.withColumn("prev_amount", prev)
    change = F.when(F.col("prev_amount") != 0,
                    (F.col("amount") - F.col("prev_amount")).cast("double")
                    / F.col("prev_amount").cast("double"))
    return out.withColumn("change", change)


MONTH_OVER_MONTH_SQL = "WITH " + CURRENT_LINES_SQL + """
, m AS (
  SELECT nm_retail, CAST(year(dt_sale) AS INT) AS vl_year, CAST(month(dt_sale) AS INT) AS vl_month,
         CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
  FROM current_lines GROUP BY 1, 2, 3
), p AS (
  SELECT *, lag(amount) OVER (PARTITION BY nm_retail ORDER BY vl_year, vl_month) AS prev_amount
  FROM m
)
SELECT nm_retail, vl_year, vl_month, amount, prev_amount,
       CASE WHEN prev_amount <> 0
            THEN (CAST(amount AS DOUBLE) - CAST(prev_amount AS DOUBLE)) / CAST(prev_amount AS DOUBLE)
       END AS change
FROM p
"""

# ---------------------------------------------------------------- top stores


def top_stores_revenue(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` stores with the highest amount, totally ordered, numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k merged on the driver, so
    only ``k`` rows per task move; the numbering window then sees just ``k`` rows.
    """
    amounts = (current(spark, data_dir).groupBy("nm_retail", "cd_store")
               .agg(F.sum("vl_gross_amount").alias("amount"))
               .where(F.col("amount").isNotNull()))
    order = [F.col("amount").desc(), F.col("nm_retail").asc(), F.col("cd_store").asc()]
    top = amounts.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("pos"), "nm_retail", "cd_store", "amount")


TOP_STORES_REVENUE_SQL = "WITH " + CURRENT_LINES_SQL + """
, a AS (
  SELECT nm_retail, cd_store, CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
  FROM current_lines GROUP BY 1, 2 HAVING sum(vl_gross_amount) IS NOT NULL
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, nm_retail, cd_store) AS INT) AS pos,
         nm_retail, cd_store, amount FROM a
) WHERE pos <= 100
"""

# ---------------------------------------------------------------- weekday profile


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's amount by ISO weekday (1 Monday .. 7 Sunday) and its share."""
    weekday = ((F.dayofweek("dt_sale") + 5) % 7 + 1).cast("int")
    by_day = (current(spark, data_dir).where(F.col("vl_gross_amount").isNotNull())
              .groupBy("nm_retail", weekday.alias("weekday"))
              .agg(F.sum("vl_gross_amount").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("nm_retail"))
    share = F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
    return by_day.withColumn("share", share)


WEEKDAY_PROFILE_SQL = "WITH " + CURRENT_LINES_SQL + """
, d AS (
  SELECT nm_retail, CAST(isodow(dt_sale) AS INT) AS weekday,
         CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
  FROM current_lines WHERE vl_gross_amount IS NOT NULL GROUP BY 1, 2
)
SELECT nm_retail, weekday, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY nm_retail) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY nm_retail) AS DOUBLE)
       END AS share
FROM d
"""

# ---------------------------------------------------------------- discount rates


def discount_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discounted lines and amount-weighted discount rate per tenant-month."""
    lines = current(spark, data_dir).where(F.col("vl_gross_amount") > 0)
    return (lines.groupBy("nm_retail", year_of("dt_sale").alias("vl_year"),
                          month_of("dt_sale").alias("vl_month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 (F.count_if(F.col("vl_discount") > 0) / F.count(F.lit(1)))
                 .cast("double").alias("discounted_share"),
                 (F.sum(F.coalesce("vl_discount", F.lit(0))).cast("double")
                  / F.sum("vl_gross_amount").cast("double")).alias("disc_rate")))


DISCOUNT_RATE_STATS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT nm_retail, CAST(year(dt_sale) AS INT) AS vl_year, CAST(month(dt_sale) AS INT) AS vl_month,
       count(*) AS n_lines,
       CAST(count(*) FILTER (WHERE vl_discount > 0) AS DOUBLE) / count(*) AS discounted_share,
       CAST(sum(coalesce(vl_discount, 0)) AS DOUBLE) / CAST(sum(vl_gross_amount) AS DOUBLE) AS disc_rate
FROM current_lines WHERE vl_gross_amount > 0 GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- baskets

TICKET_KEY = ["nm_retail", "cd_store", "dt_sale", "nr_ticket"]


def ticket_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per ticket: products ordered by item number, item count, quantity."""
    return (current(spark, data_dir).groupBy(*TICKET_KEY)
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("nr_item", "cd_product"))),
                             lambda x: x["cd_product"]).alias("products"),
                 F.count(F.lit(1)).alias("n_items"),
                 F.sum("vl_quantity_sold").alias("quantity")))


TICKET_BASKETS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT nm_retail, cd_store, dt_sale, nr_ticket,
       list(cd_product ORDER BY nr_item) AS products, count(*) AS n_items,
       CAST(sum(vl_quantity_sold) AS BIGINT) AS quantity
FROM current_lines GROUP BY 1, 2, 3, 4
"""


def basket_pair_affinity(spark: SparkSession, data_dir: str, min_tickets: int = 20) -> DataFrame:
    """Product pairs on the same ticket with support and lift, for frequent pairs.

    A pair can be frequent only if both products are, so tickets are first cut to
    their frequent products (a semi-join on a per-product count); only those are
    paired, each ticket's products once, ``a < b``.  The number of tickets is a
    scalar computed first.
    """
    # The distinct (ticket, product) pairs feed three aggregations; they are written
    # once so the merge of the landed lines runs once.
    path = fresh_dir(spark, "basket_items")
    current(spark, data_dir).select(*TICKET_KEY, "cd_product").distinct().write.parquet(path)
    items = spark.read.parquet(path)
    all_tickets = items.select(*TICKET_KEY).distinct().count()
    per_product = items.groupBy("cd_product").agg(F.count(F.lit(1)).alias("tickets"))
    frequent = per_product.where(F.col("tickets") >= min_tickets)
    kept = items.join(frequent.select("cd_product"), "cd_product", "left_semi")
    a = kept.select(*TICKET_KEY, F.col("cd_product").alias("product_a"))
    b = kept.select(*TICKET_KEY, F.col("cd_product").alias("product_b"))
    pairs = (a.join(b, TICKET_KEY).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_tickets"))
             .where(F.col("pair_tickets") >= min_tickets))
    ta = frequent.select(F.col("cd_product").alias("product_a"), F.col("tickets").alias("ta"))
    tb = frequent.select(F.col("cd_product").alias("product_b"), F.col("tickets").alias("tb"))
    out = pairs.join(ta, "product_a").join(tb, "product_b").withColumn(
        "all_tickets", F.lit(all_tickets))
    return out.select(
        "product_a", "product_b", "pair_tickets",
        (F.col("pair_tickets") / F.col("all_tickets")).cast("double").alias("support"),
        (F.col("pair_tickets").cast("double") * F.col("all_tickets")
         / (F.col("ta").cast("double") * F.col("tb"))).alias("lift"))


BASKET_PAIR_AFFINITY_SQL = "WITH " + CURRENT_LINES_SQL + """
, items AS (SELECT DISTINCT nm_retail, cd_store, dt_sale, nr_ticket, cd_product FROM current_lines)
, t AS (SELECT count(*) AS n FROM (SELECT DISTINCT nm_retail, cd_store, dt_sale, nr_ticket FROM items))
, p AS (SELECT cd_product, count(*) AS tickets FROM items GROUP BY 1)
, pairs AS (
  SELECT a.cd_product AS product_a, b.cd_product AS product_b, count(*) AS pair_tickets
  FROM items a JOIN items b ON a.nm_retail = b.nm_retail AND a.cd_store = b.cd_store
   AND a.dt_sale = b.dt_sale AND a.nr_ticket = b.nr_ticket AND a.cd_product < b.cd_product
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT product_a, product_b, pair_tickets, CAST(pair_tickets AS DOUBLE) / t.n AS support,
       CAST(pair_tickets AS DOUBLE) * t.n / (CAST(pa.tickets AS DOUBLE) * pb.tickets) AS lift
FROM pairs JOIN p pa ON pa.cd_product = product_a JOIN p pb ON pb.cd_product = product_b, t
"""

# ---------------------------------------------------------------- store gaps


def store_activity_gaps(spark: SparkSession, data_dir: str, min_gap: int = 7) -> DataFrame:
    """Gaps of ``min_gap`` days or more between consecutive sale days of open stores."""
    open_stores = (table(spark, data_dir, "stores").where(F.col("dt_closed").isNull())
                   .select("store_id", "nm_retail", "cd_store"))
    days = (current(spark, data_dir).join(open_stores, ["nm_retail", "cd_store"])
            .select("store_id", "dt_sale").distinct())
    w = Window.partitionBy("store_id").orderBy("dt_sale")
    gaps = days.select("store_id", F.col("dt_sale").alias("gap_start"),
                       F.lead("dt_sale").over(w).alias("gap_end"))
    gaps = gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int"))
    return gaps.where(F.col("gap_days") >= min_gap)


STORE_ACTIVITY_GAPS_SQL = "WITH " + CURRENT_LINES_SQL + """
, d AS (
  SELECT DISTINCT s.store_id, c.dt_sale FROM current_lines c
  JOIN stores s ON c.nm_retail = s.nm_retail AND c.cd_store = s.cd_store
  WHERE s.dt_closed IS NULL
), g AS (
  SELECT store_id, dt_sale AS gap_start,
         lead(dt_sale) OVER (PARTITION BY store_id ORDER BY dt_sale) AS gap_end FROM d
)
SELECT store_id, gap_start, gap_end, CAST(datediff('day', gap_start, gap_end) AS INT) AS gap_days
FROM g WHERE datediff('day', gap_start, gap_end) >= 7
"""

# ---------------------------------------------------------------- as-of price


def price_asof_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line with the tenant's list price in effect at the start of its sale day.

    An as-of join without a cross product: the distinct (tenant, product, day)
    triples of the lines are merged in time order with the price rows of the same
    tenant and product, and the last price at or before each day is carried
    forward by a window.  Lines then pick up their day's price by an equi-join, so a
    product sold on many lines is looked up once per day.
    """
    lines = current(spark, data_dir)
    prices = table(spark, data_dir, "price_lists")
    days = lines.select("nm_retail", "cd_product", "dt_sale").distinct()
    events = (days.select("nm_retail", "cd_product", F.col("dt_sale").cast("timestamp_ntz").alias("ts"),
                          F.lit(1).alias("kind"), F.lit(None).cast("long").alias("price_id"),
                          F.lit(None).cast("decimal(18,2)").alias("list_price"),
                          F.lit(None).cast("string").alias("price_type"), "dt_sale")
              .unionByName(prices.select(
                  "nm_retail", "cd_product", F.col("ts_effective_from").cast("timestamp_ntz").alias("ts"),
                  F.lit(0).alias("kind"), "price_id", F.col("vl_list_price").alias("list_price"),
                  F.upper("cd_price_type").alias("price_type"),
                  F.lit(None).cast("date").alias("dt_sale"))))
    w = (Window.partitionBy("nm_retail", "cd_product").orderBy("ts", "kind", "price_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    price = F.when(F.col("kind") == 0, F.struct("list_price", "price_type"))
    day_prices = (events.withColumn("p", F.last(price, ignorenulls=True).over(w))
                  .where(F.col("kind") == 1)
                  .select("nm_retail", "cd_product", "dt_sale",
                          F.col("p.list_price").alias("list_price"),
                          F.col("p.price_type").alias("price_type")))
    return (lines.join(day_prices, ["nm_retail", "cd_product", "dt_sale"], "left")
            .select("nm_retail", "cd_store", "dt_sale", "nr_ticket", "nr_item", "cd_product",
                    "list_price", "price_type"))


PRICE_ASOF_LINES_SQL = "WITH " + CURRENT_LINES_SQL + """
, ranked AS (
  SELECT c.nm_retail, c.cd_store, c.dt_sale, c.nr_ticket, c.nr_item, c.cd_product,
         p.vl_list_price AS list_price, upper(p.cd_price_type) AS price_type,
         row_number() OVER (PARTITION BY c.nm_retail, c.cd_store, c.dt_sale, c.nr_ticket, c.nr_item
                            ORDER BY p.ts_effective_from DESC NULLS LAST, p.price_id DESC NULLS LAST) AS rn
  FROM current_lines c LEFT JOIN price_lists p
    ON p.nm_retail = c.nm_retail AND p.cd_product = c.cd_product
   AND p.ts_effective_from <= CAST(c.dt_sale AS TIMESTAMP)
)
SELECT nm_retail, cd_store, dt_sale, nr_ticket, nr_item, cd_product, list_price, price_type
FROM ranked WHERE rn = 1
"""

# ---------------------------------------------------------------- enriched lines


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with their store, product and retailer attributes (left joins)."""
    stores = table(spark, data_dir, "stores").select(
        "nm_retail", "cd_store", "store_id", F.trim("nm_city").alias("nm_city"), "nm_channel")
    products = table(spark, data_dir, "products").select("cd_product", "nm_category", "nm_brand")
    retailers = table(spark, data_dir, "retailers").select("nm_retail", "cd_country")
    lines = current(spark, data_dir).select(
        "nm_retail", "cd_store", "dt_sale", "nr_ticket", "nr_item", "cd_product",
        "vl_quantity_sold", "vl_gross_amount")
    return (lines.join(stores, ["nm_retail", "cd_store"], "left")
            .join(products, "cd_product", "left")
            .join(retailers, "nm_retail", "left")
            .select("nm_retail", "cd_store", "dt_sale", "nr_ticket", "nr_item", "cd_product",
                    "vl_quantity_sold", "vl_gross_amount", "store_id", "nm_city", "nm_channel",
                    "nm_category", "nm_brand", "cd_country"))


ENRICHED_LINES_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT c.nm_retail, c.cd_store, c.dt_sale, c.nr_ticket, c.nr_item, c.cd_product,
       c.vl_quantity_sold, c.vl_gross_amount, s.store_id, trim(s.nm_city) AS nm_city,
       s.nm_channel, p.nm_category, p.nm_brand, r.cd_country
FROM current_lines c
LEFT JOIN stores s ON s.nm_retail = c.nm_retail AND s.cd_store = c.cd_store
LEFT JOIN products p ON p.cd_product = c.cd_product
LEFT JOIN retailers r ON r.nm_retail = c.nm_retail
"""

# ---------------------------------------------------------------- approximate and sampled

# Each distinct-count sketch keeps up to 2 ** 15 hashes: groups below that size are exact,
# and above it three standard errors stay under 2%.
SKETCH_LOG_SIZE = 15
# Rank accuracy of the quantile sketch: its rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickets and products per tenant and sale month.

    Both theta sketches come from one aggregation over one scan and merge map-side like
    any partial aggregate.
    """
    def distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(value), F.lit(SKETCH_LOG_SIZE)))

    ticket = F.struct(F.trim("cd_store"), F.col("dt_sale"), F.col("nr_ticket"))
    return (table(spark, data_dir, "sellout_landing").where(F.col("dt_sale").isNotNull())
            .groupBy("nm_retail", year_of("dt_sale").alias("vl_year"), month_of("dt_sale").alias("vl_month"))
            .agg(distinct(ticket).alias("tickets"), distinct(F.trim("cd_product")).alias("products")))


APPROX_DISTINCT_TICKETS_SQL = """
SELECT nm_retail, CAST(year(dt_sale) AS INT) AS vl_year, CAST(month(dt_sale) AS INT) AS vl_month,
       count(DISTINCT (trim(cd_store), dt_sale, nr_ticket)) AS tickets,
       count(DISTINCT trim(cd_product)) AS products
FROM sellout_landing WHERE dt_sale IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_ticket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ticket count and approximate median and 90th percentile ticket value per tenant."""
    tickets = (current(spark, data_dir).groupBy(*TICKET_KEY)
               .agg(F.coalesce(F.sum("vl_gross_amount"), F.lit(0)).cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (tickets.groupBy("nm_retail")
            .agg(F.count(F.lit(1)).alias("n_tickets"), q.alias("q"))
            .select("nm_retail", "n_tickets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


AUDIT_FRACTION = 0.01
AUDIT_SEED = 42


def audit_sample_lines(spark: SparkSession, data_dir: str, fraction: float = AUDIT_FRACTION,
                       seed: int = AUDIT_SEED) -> DataFrame:
    """A reproducible sample of landed lines (each row kept with probability ``fraction``).

    A row is kept by a hash of the seed, its file's name and its place in that file, so the
    same seed over the same files gives the same rows however the scan is split.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 30))
    return table(spark, data_dir, "sellout_landing").where(place < int(fraction * (1 << 30)))


# ---------------------------------------------------------------- price changes


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list price with the previous price of its tenant and product and the change in %."""
    prices = table(spark, data_dir, "price_lists")
    w = Window.partitionBy("nm_retail", "cd_product").orderBy("ts_effective_from", "price_id")
    out = prices.select("price_id", "nm_retail", "cd_product", "ts_effective_from", "vl_list_price",
                        F.lag("vl_list_price").over(w).alias("prev_price"))
    pct = F.when(F.col("prev_price") != 0,
                 (F.col("vl_list_price") - F.col("prev_price")).cast("double")
                 / F.col("prev_price").cast("double") * 100)
    return out.withColumn("pct_change", pct)


PRICE_CHANGE_HISTORY_SQL = """
SELECT price_id, nm_retail, cd_product, ts_effective_from, vl_list_price, prev_price,
       CASE WHEN prev_price <> 0
            THEN (CAST(vl_list_price AS DOUBLE) - CAST(prev_price AS DOUBLE)) / CAST(prev_price AS DOUBLE) * 100
       END AS pct_change
FROM (SELECT *, lag(vl_list_price) OVER (PARTITION BY nm_retail, cd_product
                                         ORDER BY ts_effective_from, price_id) AS prev_price
      FROM price_lists)
"""

# ---------------------------------------------------------------- revenue classes


def product_revenue_classes(spark: SparkSession, data_dir: str, limit_a: str = "0.80", limit_b: str = "0.95") -> DataFrame:
    """Every product's place by revenue and its class by the running share of the total.

    A product is in class A while those before it make up less than ``limit_a`` of the total,
    then in B up to ``limit_b``, then in C.  Shares need a total above 0.
    """
    amounts = (current(spark, data_dir).groupBy("cd_product").agg(F.sum("vl_gross_amount").cast("decimal(28,2)").alias("amount"))
               .where(F.col("amount").isNotNull()))
    ranked, total = running_totals(amounts, [F.desc("amount"), F.asc("cd_product")], "amount")
    whole = F.lit(total if total is not None and total > 0 else None).cast("decimal(28,2)")

    def below(limit: str) -> Column:
        return F.col("before") < whole * F.lit(limit).cast("decimal(5,4)")

    share = (F.col("before") + F.col("amount")).cast("double") / whole.cast("double")
    classes = F.when(below(limit_a), "A").when(below(limit_b), "B").when(whole.isNotNull(), "C")
    return ranked.select(F.col("pos").cast("long").alias("pos"), "cd_product", "amount", share.alias("running_share"),
                         classes.alias("class"))


PRODUCT_REVENUE_CLASSES_SQL = "WITH " + CURRENT_LINES_SQL + """,
amounts AS (SELECT cd_product, CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount FROM current_lines
            GROUP BY 1 HAVING sum(vl_gross_amount) IS NOT NULL),
ranked AS (SELECT *, row_number() OVER o AS pos, sum(amount) OVER o AS upto, sum(amount) OVER () AS whole
           FROM amounts WINDOW o AS (ORDER BY amount DESC, cd_product ROWS UNBOUNDED PRECEDING))
SELECT pos, cd_product, amount, CASE WHEN whole > 0 THEN CAST(upto AS DOUBLE) / CAST(whole AS DOUBLE) END AS running_share,
       CASE WHEN whole <= 0 THEN NULL WHEN (upto - amount) * 100 < whole * 80 THEN 'A'
            WHEN (upto - amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
"""
