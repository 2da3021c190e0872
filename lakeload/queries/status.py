"""Job status messages: parsing the producer's records, daily health, latest runs.

The producer writes ``{"parameters": "...", "hora": dd-MM-yyyy HH:mm:ss, "status": "..."}``
with the time usually unquoted, which is not valid JSON.  Parsing quotes a bare time
first and then reads the record with ``from_json``, all as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.spec import validate_specs
from lakeload.queries.common import table

OK_TOPIC = "etl-status"
ERROR_TOPIC = "etl-status-error"
MESSAGE_KEY = ["ds_topic", "nr_partition", "nr_offset"]
STATUS_FIELDS = "parameters STRING, hora STRING, status STRING"
TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _param(params: F.Column, name: str) -> F.Column:
    """Value of ``name=`` in a comma-separated ``k=v`` list (split at the first ``=``)."""
    return F.when(params.rlike(rf"(^|,){name}="),
                  F.regexp_extract(params, rf"(^|,){name}=([^,]*)", 2))


def parse_status(messages: DataFrame, value_col: str = "ds_value") -> DataFrame:
    """Adds run_time, tenant, year, month, status, ok and parse_ok to status messages."""
    quoted = F.regexp_replace(value_col, r'("hora"\s*:\s*)(\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2})',
                              '$1"$2"')
    rec = F.from_json(quoted, STATUS_FIELDS)
    run_time = F.try_to_timestamp(rec["hora"], F.lit(TIME_FORMAT)).cast("timestamp_ntz")
    parsed = messages.withColumns({"_rec": rec, "_time": run_time})
    ok_parse = (F.col("_rec").isNotNull() & F.col("_rec.parameters").isNotNull()
                & F.col("_rec.status").isNotNull() & F.col("_time").isNotNull())
    params = F.col("_rec.parameters")
    return parsed.select(
        *messages.columns,
        F.when(ok_parse, F.col("_time")).alias("run_time"),
        F.when(ok_parse, _param(params, "tenant")).alias("tenant"),
        F.when(ok_parse, _param(params, "year").try_cast("int")).alias("year"),
        F.when(ok_parse, _param(params, "month").try_cast("int")).alias("month"),
        F.when(ok_parse, F.col("_rec.status")).alias("status"),
        F.when(F.col("ds_topic") == OK_TOPIC, True)
        .when(F.col("ds_topic") == ERROR_TOPIC, False).alias("ok"),
        ok_parse.alias("parse_ok"))


def status_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per message (copies of a delivery collapse on topic, partition, offset)."""
    msgs = table(spark, data_dir, "run_status").dropDuplicates(MESSAGE_KEY)
    return parse_status(msgs).select(
        "ds_topic", "nr_partition", "nr_offset", "ts_kafka", "run_time", "tenant", "year",
        "month", "status", "ok", "parse_ok")


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures and failure rate per tenant and day of run time."""
    parsed = (parse_status(table(spark, data_dir, "run_status")).where("parse_ok")
              .dropDuplicates(["ds_topic", "ds_value"]))
    return (parsed.groupBy("tenant", F.to_date("run_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("ds_topic") == ERROR_TOPIC).alias("failures"))
            .withColumn("fail_rate", F.col("failures").cast("double") / F.col("runs")))


def latest_run_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reported run of each tenant with its outcome and parameters."""
    parsed = parse_status(table(spark, data_dir, "run_status")).where(
        F.col("parse_ok") & F.col("tenant").isNotNull())
    latest = (parsed.groupBy("tenant")
              .agg(F.max_by(F.struct("run_time", "ok", "year", "month", "ds_topic"),
                            F.struct("run_time", "ts_kafka", "nr_offset")).alias("m")))
    return latest.select("tenant", "m.run_time", "m.ok", "m.year", "m.month", "m.ds_topic")


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each registered job spec is valid, and its first error."""
    return validate_specs(table(spark, data_dir, "job_specs"))



# Reference SQL (DuckDB) for the parsing jobs: the same fields read with patterns.
PARSED_STATUS_SQL = r"""
parsed AS (
  SELECT *, regexp_extract(ds_value, '"parameters"\s*:\s*"([^"]*)"', 1) AS params,
         try_strptime(nullif(regexp_extract(ds_value,
             '"hora"\s*:\s*"?([0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1), ''),
             '%d-%m-%Y %H:%M:%S') AS run_time,
         regexp_extract(ds_value, '"status"\s*:\s*"([^"]*)"', 1) AS status
  FROM run_status
), typed AS (
  SELECT ds_topic, nr_partition, nr_offset, ts_kafka, ds_value, run_time,
         CASE WHEN regexp_matches(params, '(^|,)tenant=') THEN regexp_extract(params, '(^|,)tenant=([^,]*)', 2) END AS tenant,
         TRY_CAST(regexp_extract(params, '(^|,)year=([^,]*)', 2) AS INT) AS year,
         TRY_CAST(regexp_extract(params, '(^|,)month=([^,]*)', 2) AS INT) AS month,
         status,
         CASE WHEN ds_topic = 'etl-status' THEN true WHEN ds_topic = 'etl-status-error' THEN false END AS ok,
         run_time IS NOT NULL AND status <> '' AND params <> '' AS parse_ok
  FROM parsed
)
"""

STATUS_MESSAGE_PARSE_SQL = "WITH " + PARSED_STATUS_SQL + """
SELECT DISTINCT ds_topic, nr_partition, nr_offset, ts_kafka, run_time, tenant, year, month, status, ok, parse_ok
FROM typed
"""

RUN_HEALTH_DAILY_SQL = "WITH " + PARSED_STATUS_SQL + """
, firsts AS (SELECT DISTINCT ds_topic, ds_value, tenant, run_time FROM typed WHERE parse_ok)
SELECT tenant, CAST(run_time AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE ds_topic = 'etl-status-error') AS failures,
       CAST(count(*) FILTER (WHERE ds_topic = 'etl-status-error') AS DOUBLE) / count(*) AS fail_rate
FROM firsts GROUP BY 1, 2
"""

LATEST_RUN_PER_TENANT_SQL = "WITH " + PARSED_STATUS_SQL + """
SELECT tenant, run_time, ok, year, month, ds_topic FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY run_time DESC, ts_kafka DESC, nr_offset DESC) AS rn
  FROM typed WHERE parse_ok AND tenant IS NOT NULL
) WHERE rn = 1
"""
