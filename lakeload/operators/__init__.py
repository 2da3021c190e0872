"""Operators over DataFrames and Parquet tables: merges, mutations, backfills, loops."""
