"""Tenant reports run as job specs: monthly totals, per-tenant runs, audits, exports.

The monthly report is the library's end-to-end path: a spec loads the landed lines,
a parameterised SQL step computes one tenant-year's monthly totals over current
lines, and the output is written as Parquet partitioned by period, replacing only
the periods present, so a rerun leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.mutate import replace_partitions
from lakeload.plans.runner import RunSettings, run_job
from lakeload.queries.common import CURRENT_LINES_SQL, current_lines_sql, sql_text
from lakeload.session import fresh_dir
from lakeload.sinks.writers import LOSSLESS_CSV, LOSSLESS_JSON, write_files

MONTHLY_SCHEMA = T.StructType([
    T.StructField("n_lines", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("vl_year", T.IntegerType()),
    T.StructField("vl_month", T.IntegerType()),
])
MONTHLY_COLUMNS = ["vl_year", "vl_month", "n_lines", "quantity", "amount"]


def monthly_report_spec(landing_path: str, output_path: str) -> dict:
    """The job spec of the monthly report: one load, one SQL step, one output."""
    return {
        "load": [{"source": "local", "method": "read", "format": "parquet",
                  "pathFiles": landing_path, "tempView": "sellout"}],
        "transform": [{"sourceQuery": "local", "pathQuery": "monthly_report.sql",
                       "tempView": "monthly"}],
        "output": [{"source": "local", "tempViewToWrite": "monthly", "format": "parquet",
                    "mode": "overwrite", "partitionedBy": ["vl_year", "vl_month"],
                    "pathOutputFiles": output_path}],
    }


def run_monthly_report(spark: SparkSession, landing_path: str, output_path: str,
                       tenant: str, year: int, name: str = "monthly_tenant_report"):
    """Runs the monthly report job for one tenant and year; returns the run result."""
    settings = RunSettings(sql_texts={"monthly_report.sql": sql_text("monthly_report.sql")})
    return run_job(spark, monthly_report_spec(landing_path, output_path),
                   parameters={"tenant": tenant, "year": int(year)}, settings=settings,
                   name=name)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path).select(*MONTHLY_COLUMNS)


def monthly_tenant_report(spark: SparkSession, data_dir: str, tenant: str = "acme",
                          year: int = 2023) -> DataFrame:
    """Monthly totals of one tenant and year, written by the job and read back."""
    out = fresh_dir(spark, "monthly_tenant_report")
    run_monthly_report(spark, f"{data_dir}/sellout_landing.parquet", out, tenant, year)
    return read_monthly(spark, out)


MONTHLY_TENANT_REPORT_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT CAST(year(dt_sale) AS INT) AS vl_year, CAST(month(dt_sale) AS INT) AS vl_month,
       count(*) AS n_lines, CAST(sum(vl_quantity_sold) AS BIGINT) AS quantity,
       CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
FROM current_lines
WHERE nm_retail = 'acme' AND year(dt_sale) = 2023
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- every tenant and year

# The monthly report for many parameter sets at once: the runs are rows of a ``runs``
# view (tenant, year), bound by a join instead of spliced into the text.
ALL_RUNS_SQL_FILE = "monthly_report_runs.sql"
RUN_YEARS = (2022, 2023, 2024)


def all_tenants_monthly_runs(spark: SparkSession, data_dir: str,
                             years: tuple[int, ...] = RUN_YEARS) -> DataFrame:
    """The monthly report of every retailer and year, collected into one table.

    The parameter sets (each retailer with each year) are a view joined to the lines, so one
    job computes every run's rows: tenant names with spaces, quotes or non-ASCII
    letters are values, never SQL text, and ``007`` and ``7`` stay apart.
    """
    out = fresh_dir(spark, "all_tenants_monthly_runs")
    spec = {
        "load": [{"source": "local", "method": "read", "format": "parquet",
                  "pathFiles": f"{data_dir}/sellout_landing.parquet", "tempView": "sellout"},
                 {"source": "local", "method": "read", "format": "parquet",
                  "pathFiles": f"{data_dir}/retailers.parquet", "tempView": "retailers"}],
        "transform": [{"sourceQuery": "local", "tempView": "runs",
                       "sql": "SELECT nm_retail AS tenant, explode(:years) AS year FROM retailers"},
                      {"sourceQuery": "local", "pathQuery": ALL_RUNS_SQL_FILE, "tempView": "monthly"}],
        "output": [{"source": "local", "tempViewToWrite": "monthly", "format": "parquet",
                    "mode": "overwrite", "partitionedBy": ["nm_retail", "vl_year"],
                    "pathOutputFiles": out}],
    }
    settings = RunSettings(sql_texts={ALL_RUNS_SQL_FILE: sql_text(ALL_RUNS_SQL_FILE)})
    run_job(spark, spec, parameters={"years": list(years)}, settings=settings,
            name="all_tenants_monthly_runs")
    schema = T.StructType([f for f in MONTHLY_SCHEMA.fields if f.name != "vl_year"]
                          + [T.StructField("nm_retail", T.StringType()),
                             T.StructField("vl_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(out).select("nm_retail", *MONTHLY_COLUMNS)


ALL_TENANTS_MONTHLY_RUNS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT c.nm_retail, CAST(year(dt_sale) AS INT) AS vl_year, CAST(month(dt_sale) AS INT) AS vl_month,
       count(*) AS n_lines, CAST(sum(vl_quantity_sold) AS BIGINT) AS quantity,
       CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
FROM current_lines c JOIN retailers r ON r.nm_retail = c.nm_retail
WHERE year(dt_sale) BETWEEN 2022 AND 2024
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- audit rows

AUDIT_YEAR = 2023


def run_audit_rows(spark: SparkSession, data_dir: str, year: int = AUDIT_YEAR,
                   parallel: int = 4) -> DataFrame:
    """One audit row per retailer's monthly report run, with a message-shaped key and value.

    Each run is a separate job (its own spec, parameters and output folder), run a
    few at a time; rows written are counted during each write.  Landing is dealt out by
    tenant once, so each run reads only its own folder.  A failed run is recorded with
    status ``error`` rather than stopping the others, and every row is appended to the
    audit table.
    """
    from concurrent.futures import ThreadPoolExecutor

    from lakeload.sinks.audit import FAILURE, AuditRow, append_audit, audit_frame, status_value

    root = fresh_dir(spark, "run_audit_rows")
    landing = f"{root}/landing"
    write_files(spark.read.parquet(f"{data_dir}/sellout_landing.parquet"), "parquet", landing, "overwrite",
                partition_by=["nm_retail"])
    # The retailer list is the fixed tenant directory, one row per tenant.
    tenants = [r.nm_retail for r in spark.read.parquet(f"{data_dir}/retailers.parquet")
               .select("nm_retail").collect()]

    def one(i_tenant):
        i, tenant = i_tenant
        params = f"tenant={tenant},year={year}"
        try:
            res = run_monthly_report(spark, landing, f"{root}/run-{i}", tenant, year,
                                     name="monthly_tenant_report")
            row = res.audit[-1]
            row.parameters = params
            return tenant, row
        except Exception as exc:  # recorded as a failed run
            return tenant, AuditRow(job="monthly_tenant_report", step="run", parameters=params,
                                    n_rows=0, status=FAILURE, error=str(exc))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(one, enumerate(tenants)))
    append_audit(audit_frame(spark, [row for _, row in results]), f"{root}/audit")
    by_tenant = spark.createDataFrame(
        [(t, int(row.n_rows or 0), row.status, row.parameters, row.run_at) for t, row in results],
        "nm_retail string, n_rows bigint, status string, parameters string, run_at timestamp")
    return by_tenant.select(
        "nm_retail", "n_rows", "status", F.col("nm_retail").alias("key"),
        status_value(F.col("parameters"), F.col("n_rows"), F.col("status")).alias("value"),
        "run_at")


# ---------------------------------------------------------------- export fan-out

TOTALS_SQL_FILE = "tenant_month_totals.sql"
TOTALS_SCHEMA = T.StructType([
    T.StructField("nm_retail", T.StringType()),
    T.StructField("vl_month", T.IntegerType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("vl_year", T.IntegerType()),
])
TOTALS_PARTITIONS = ["nm_retail", "vl_year", "vl_month"]
TOTALS_COLUMNS = ["nm_retail", "vl_year", "vl_month", "n_lines", "quantity", "amount"]
EXPORT_FORMATS = ("csv", "json", "parquet")


def _export_options(fmt: str) -> dict:
    if fmt == "csv":
        return {**LOSSLESS_CSV, "sep": ";"}
    if fmt == "json":
        return dict(LOSSLESS_JSON)
    return {}


def export_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant-month totals written to CSV, JSON and Parquet in order; each read back.

    The three outputs share one view, which the runner computes once and keeps for
    all writes.  One row per format: rows and total amount read back, and the
    output's status from the run audit.
    """
    root = fresh_dir(spark, "export_fanout")
    spec = {
        "load": [{"source": "local", "method": "read", "format": "parquet",
                  "pathFiles": f"{data_dir}/sellout_landing.parquet", "tempView": "sellout"}],
        "transform": [{"sourceQuery": "local", "pathQuery": TOTALS_SQL_FILE, "tempView": "totals"}],
        "output": [{"source": "local", "tempViewToWrite": "totals", "format": fmt, "mode": "overwrite",
                    "partitionedBy": ["vl_year"], "options": _export_options(fmt),
                    "pathOutputFiles": f"{root}/{fmt}"} for fmt in EXPORT_FORMATS],
    }
    settings = RunSettings(sql_texts={TOTALS_SQL_FILE: sql_text(TOTALS_SQL_FILE)})
    result = run_job(spark, spec, settings=settings, name="export_fanout")
    status = {row.format: ("ok" if row.status == "success" else row.status) for row in result.audit}
    frames = []
    for fmt in EXPORT_FORMATS:
        back = (spark.read.schema(TOTALS_SCHEMA).options(**_export_options(fmt))
                .format(fmt).load(f"{root}/{fmt}"))
        frames.append(back.agg(F.count(F.lit(1)).alias("n_rows"),
                               F.sum("amount").cast("decimal(38,2)").alias("total_amount"))
                      .select(F.lit(fmt).alias("format"), "n_rows", "total_amount",
                              F.lit(status.get(fmt, "error")).alias("status")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


EXPORT_FANOUT_SQL = "WITH " + CURRENT_LINES_SQL + """
, t AS (SELECT nm_retail, year(dt_sale), month(dt_sale), sum(vl_gross_amount) AS amount
        FROM current_lines GROUP BY 1, 2, 3)
SELECT f.format, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, 'ok' AS status
FROM t, (VALUES ('csv'), ('json'), ('parquet')) f(format)
GROUP BY 1
"""

# ---------------------------------------------------------------- period overwrite

RERUN_CUTOFF = "2024-01-01 00:00:00"


def period_overwrite_rerun(spark: SparkSession, data_dir: str, year: int = 2023,
                           month: int = 12) -> DataFrame:
    """Tenant-month totals from early batches, then one month rerun from all batches.

    The rerun's output replaces that month whole: a tenant whose lines were all deleted
    since has no row left in it.  Every other partition's files stay as they were.
    """
    root = fresh_dir(spark, "period_overwrite_rerun")
    out, redone = f"{root}/totals", f"{root}/rerun"
    landing = f"{data_dir}/sellout_landing.parquet"
    settings = RunSettings(sql_texts={TOTALS_SQL_FILE: sql_text(TOTALS_SQL_FILE)})

    def spec(filter_sql: str, target: str) -> dict:
        return {
            "load": [{"source": "local", "method": "read", "format": "parquet",
                      "pathFiles": landing, "tempView": "landing"}],
            "transform": [{"sourceQuery": "local", "tempView": "sellout",
                           "sql": f"SELECT * FROM landing WHERE {filter_sql}"},
                          {"sourceQuery": "local", "pathQuery": TOTALS_SQL_FILE, "tempView": "totals"}],
            "output": [{"source": "local", "tempViewToWrite": "totals", "format": "parquet",
                        "mode": "overwrite", "partitionedBy": TOTALS_PARTITIONS,
                        "pathOutputFiles": target}],
        }

    run_job(spark, spec("ts_extracted < CAST(:cutoff AS TIMESTAMP_NTZ)", out),
            parameters={"cutoff": RERUN_CUTOFF}, settings=settings, name="tenant_month_totals")
    run_job(spark, spec("dt_sale >= make_date(:year, :month, 1) "
                        "AND dt_sale < add_months(make_date(:year, :month, 1), 1)", redone),
            parameters={"year": year, "month": month}, settings=settings,
            name="tenant_month_totals_rerun")
    totals, month_totals = (spark.read.schema(TOTALS_SCHEMA).parquet(p) for p in (out, redone))
    old = totals.where((F.col("vl_year") == year) & (F.col("vl_month") == month))
    replace_partitions(spark, out, TOTALS_SCHEMA, TOTALS_PARTITIONS, month_totals, old.select(*TOTALS_PARTITIONS))
    return spark.read.schema(TOTALS_SCHEMA).parquet(out).select(*TOTALS_COLUMNS)


PERIOD_OVERWRITE_RERUN_SQL = (
    "WITH " + current_lines_sql(
        "(SELECT * FROM sellout_landing WHERE ts_extracted < TIMESTAMP '2024-01-01 00:00:00')", "early")
    + ", " + current_lines_sql("sellout_landing", "late") + """
SELECT nm_retail, CAST(year(dt_sale) AS INT) AS vl_year, CAST(month(dt_sale) AS INT) AS vl_month,
       count(*) AS n_lines, CAST(sum(vl_quantity_sold) AS BIGINT) AS quantity,
       CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount
FROM early WHERE NOT (year(dt_sale) = 2023 AND month(dt_sale) = 12) GROUP BY 1, 2, 3
UNION ALL
SELECT nm_retail, CAST(year(dt_sale) AS INT), CAST(month(dt_sale) AS INT), count(*),
       CAST(sum(vl_quantity_sold) AS BIGINT), CAST(sum(vl_gross_amount) AS DECIMAL(28,2))
FROM late WHERE year(dt_sale) = 2023 AND month(dt_sale) = 12 GROUP BY 1, 2, 3
""")
