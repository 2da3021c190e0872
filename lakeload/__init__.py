"""lakeload: declarative, multi-tenant batch jobs for a sell-out data lake, on Spark.

Jobs load files, tables or database tables into named views, transform them with
parameterised SQL and write partitioned files, tables or database tables.  Around
that core sit tenant- and batch-scoped scans, month-by-month incremental runs,
merges of landed batches into current tables, history backfills and run audits.
Everything runs as DataFrame and SQL plans, so Catalyst prunes, pushes down and
plans the shuffles.
"""

__version__ = "0.1.0"
