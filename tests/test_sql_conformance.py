"""User SQL run through job specs (non-ANSI job session) against DuckDB on the same tables.

Each case gives the Spark text and, where the dialects differ, the DuckDB text.
"""

import decimal
import math
import os

import pytest
from lakeload.session import job_session

TABLES = ["lineitem", "orders", "customer", "nation", "region", "supplier", "part",
          "sellout_landing", "stores", "products"]

CASES = {
    "project_filter": """
        SELECT o_orderkey, CASE WHEN o_totalprice > 100000 THEN 'big' ELSE 'small' END AS size,
               o_orderstatus IN ('F', 'O') AS known, o_orderpriority LIKE '1-%' AS urgent,
               o_totalprice BETWEEN 1000 AND 5000 AS mid, o_custkey IS NULL AS no_cust
        FROM orders WHERE o_orderkey % 7 = 3""",
    "join_inner_left_full": """
        SELECT n.n_name, r.r_name, count(s.s_suppkey) AS n_supp
        FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey
        LEFT JOIN supplier s ON s.s_nationkey = n.n_nationkey
        GROUP BY n.n_name, r.r_name""",
    "join_full_outer": """
        SELECT coalesce(a.k, b.k) AS k, a.n AS na, b.n AS nb
        FROM (SELECT c_nationkey AS k, count(*) AS n FROM customer GROUP BY 1) a
        FULL JOIN (SELECT s_nationkey AS k, count(*) AS n FROM supplier GROUP BY 1) b ON a.k = b.k""",
    "semi_anti": """
        SELECT c_custkey, EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey) AS has_orders
        FROM customer c
        WHERE c_nationkey IN (SELECT n_nationkey FROM nation WHERE n_regionkey = 1)""",
    "range_join": """
        SELECT o.o_orderkey, count(*) AS n
        FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
         AND l.l_shipdate BETWEEN o.o_orderdate AND o.o_orderdate + INTERVAL 60 DAY
        GROUP BY o.o_orderkey""",
    "aggregate_having_distinct": """
        SELECT l_returnflag, l_linestatus, count(*) AS n, count(DISTINCT l_suppkey) AS n_supp,
               sum(l_quantity) AS q, avg(l_discount) AS d
        FROM lineitem GROUP BY 1, 2 HAVING count(*) > 10""",
    "grouping_sets_rollup_cube": """
        SELECT r_name, n_name, count(*) AS n FROM nation JOIN region ON n_regionkey = r_regionkey
        GROUP BY ROLLUP (r_name, n_name)
        UNION ALL
        SELECT c_mktsegment, CAST(c_nationkey AS VARCHAR(10)), count(*) FROM customer
        GROUP BY CUBE (c_mktsegment, c_nationkey)
        UNION ALL
        SELECT nm_retail, nm_channel, count(*) FROM stores
        GROUP BY GROUPING SETS ((nm_retail), (nm_channel), ())""",
    "window_rank": """
        SELECT nm_retail, store_id, row_number() OVER (PARTITION BY nm_retail ORDER BY store_id) AS rn,
               rank() OVER (PARTITION BY nm_retail ORDER BY nm_channel) AS rk,
               dense_rank() OVER (PARTITION BY nm_retail ORDER BY nm_channel) AS drk,
               ntile(3) OVER (PARTITION BY nm_retail ORDER BY store_id) AS third
        FROM stores""",
    "window_frames": """
        SELECT o_custkey, o_orderkey,
               lag(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderkey) AS prev,
               lead(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderkey) AS nxt,
               sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderkey
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving,
               count(*) OVER (PARTITION BY o_custkey ORDER BY o_orderkey
                              RANGE BETWEEN 100 PRECEDING AND CURRENT ROW) AS near
        FROM orders""",
    "sort_limit": """
        SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 25""",
    "set_ops": """
        SELECT 'u' AS op, s_nationkey AS k FROM supplier UNION SELECT 'u', c_nationkey FROM customer
        UNION ALL
        SELECT 'i', k FROM (SELECT s_nationkey AS k FROM supplier INTERSECT SELECT c_nationkey FROM customer)
        UNION ALL
        SELECT 'e', k FROM (SELECT c_nationkey AS k FROM customer EXCEPT SELECT s_nationkey FROM supplier)
        UNION ALL
        SELECT 'ia', k FROM (SELECT s_nationkey AS k FROM supplier INTERSECT ALL SELECT c_nationkey FROM customer)
        UNION ALL
        SELECT 'ea', k FROM (SELECT c_nationkey AS k FROM customer EXCEPT ALL SELECT s_nationkey FROM supplier)""",
    "string_functions": """
        SELECT cd_store, upper(trim(nm_city)) AS city, lower(ds_store_name) AS name,
               substring(cd_store, 1, 3) AS prefix, length(ds_store_name) AS len,
               concat(nm_retail, '/', cd_store) AS path, replace(nm_city, ' ', '_') AS under,
               lpad(CAST(store_id AS VARCHAR(20)), 6, '0') AS padded
        FROM stores""",
    "math_functions": """
        SELECT o_orderkey, round(o_totalprice / 3, 2) AS r, abs(o_totalprice - 100000) AS a,
               power(CAST(o_orderkey % 10 AS DOUBLE), 2) AS p, CAST(floor(o_totalprice) AS BIGINT) AS c,
               coalesce(nullif(o_orderkey % 5, 0), -1) AS z
        FROM orders""",
}

DIALECT = {
    "date_functions": (
        """SELECT o_orderkey, CAST(date_trunc('MONTH', o_orderdate) AS DATE) AS m,
                  add_months(CAST(o_orderdate AS DATE), 2) AS plus2,
                  datediff(CAST(o_orderdate AS DATE), DATE '1995-01-01') AS days,
                  date_format(o_orderdate, 'yyyy-MM') AS ym, year(o_orderdate) AS y
           FROM orders""",
        """SELECT o_orderkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS m,
                  CAST(CAST(o_orderdate AS DATE) + INTERVAL 2 MONTH AS DATE) AS plus2,
                  datediff('day', DATE '1995-01-01', CAST(o_orderdate AS DATE)) AS days,
                  strftime(o_orderdate, '%Y-%m') AS ym, year(o_orderdate) AS y
           FROM orders"""),
    "array_explode": (
        """SELECT s_suppkey, element_at(split(s_name, '#'), 1) AS head, x
           FROM supplier LATERAL VIEW explode(array(s_nationkey, s_suppkey % 3)) t AS x""",
        """SELECT s_suppkey, string_split(s_name, '#')[1] AS head, unnest([s_nationkey, s_suppkey % 3]) AS x
           FROM supplier"""),
    "json_functions": (
        """SELECT nm_process_id, nr_ticket, nr_item, get_json_object(ds_attributes, '$.pay') AS pay,
                  to_json(named_struct('t', nr_ticket, 'i', nr_item)) AS js
           FROM sellout_landing WHERE nm_retail = 'acme'""",
        """SELECT nm_process_id, nr_ticket, nr_item,
                  json_extract_string(CASE WHEN json_valid(ds_attributes) THEN ds_attributes END, '$.pay') AS pay,
                  to_json({'t': nr_ticket, 'i': nr_item}) AS js
           FROM sellout_landing WHERE nm_retail = 'acme'"""),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, str):
        return v.replace(" ", "")
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_job_session_keeps_settings_changed_at_run_time(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "12345", "spark.sql.ansi.enabled": "true", "job.own.key": "x"}
    before = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        session = job_session(spark)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "12345"
    assert session.conf.get("job.own.key") == "x"
    assert session.conf.get("spark.sql.ansi.enabled") == "false"
