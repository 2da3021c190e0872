"""Command-line entry points for ``spark-submit``: run a job spec, or backfill a tenant.

    spark-submit lakeload/plans/cli.py run --spec s3a://cfg/jobs/monthly.json \\
        --base-dir s3a://lake --parameters "tenant=acme,year=2023" --audit s3a://lake/audit

    spark-submit lakeload/plans/cli.py backfill --raw s3a://lake/raw --table sellout \\
        --tenant acme --target s3a://lake/tables/sellout/acme --mode replace_periods \\
        --schema "cd_store STRING, cd_product STRING, ..."

The session comes from ``spark-submit`` (master, resources, ``spark.checkpoint.dir``);
the exit code is 1 when the run fails, after its audit rows are written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lakeload.functions.params import parse_parameters, parse_path_lists
from lakeload.operators.backfill import MODES, backfill_from_tree
from lakeload.plans.runner import RunSettings, run_job
from lakeload.sinks.audit import append_audit


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeload")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job spec")
    run.add_argument("--spec", required=True, help="URI of the JSON spec")
    run.add_argument("--base-dir", help="root for relative paths")
    run.add_argument("--parameters", default="", help="k=v,k2=v2")
    run.add_argument("--tenant")
    run.add_argument("--table")
    run.add_argument("--part-id")
    run.add_argument("--process-id")
    run.add_argument("--tenant-folder")
    run.add_argument("--paths-parquet", default="", help="view=p1|p2,... (partition folders)")
    run.add_argument("--paths-files", default="", help="view=p1|p2,... (files or leaf folders)")
    run.add_argument("--audit", help="URI of the audit table to append to")
    fill = sub.add_parser("backfill", help="load one tenant's raw history into its table")
    fill.add_argument("--raw", required=True, help="root holding the raw table folder")
    fill.add_argument("--table", required=True, help="raw table folder under --raw")
    fill.add_argument("--tenant", required=True)
    fill.add_argument("--target", required=True, help="URI of the tenant's table")
    fill.add_argument("--schema", required=True, help="DDL of the raw files' columns")
    fill.add_argument("--year", type=int)
    fill.add_argument("--month", type=int)
    fill.add_argument("--mode", choices=MODES, default="append")
    fill.add_argument("--table-name", help="catalog name to create or attach")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.command == "backfill":
        backfill_from_tree(spark, args.raw, args.table, args.target, args.tenant,
                           T.StructType.fromDDL(args.schema), args.year, args.month, args.mode,
                           args.table_name)
        return 0
    spec_text = spark.read.option("wholetext", "true").text(args.spec).first()[0]
    settings = RunSettings(base_dir=args.base_dir, tenant=args.tenant, table=args.table,
                           part_id=args.part_id, process_id=args.process_id,
                           tenant_folder=args.tenant_folder,
                           partition_lists=parse_path_lists(args.paths_parquet),
                           file_lists=parse_path_lists(args.paths_files))
    result = run_job(spark, spec_text, parameters=parse_parameters(args.parameters),
                     settings=settings, name=args.spec.rsplit("/", 1)[-1], raise_on_error=False)
    if args.audit:
        append_audit(result.audit_frame(), args.audit)
    return 0 if result.error is None else 1


if __name__ == "__main__":
    sys.exit(main())
