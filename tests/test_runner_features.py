"""Runner features: load-time statements, spec-driven period loops, preview, JDBC, base paths."""

import os

from pyspark.sql import types as T


def test_command_line_runs_a_spec_and_appends_audit(spark, tmp_root):
    import json

    from lakeload.plans.cli import main
    spark.range(5).write.parquet(f"{tmp_root}/in")
    spec = {"load": [{"source": "local", "method": "read", "format": "parquet", "pathFiles": "in",
                      "tempView": "i"}],
            "transform": [{"sourceQuery": "local", "sql": "SELECT id FROM i WHERE id >= :lo", "tempView": "o"}],
            "output": [{"source": "local", "tempViewToWrite": "o", "format": "parquet", "mode": "overwrite",
                        "pathOutputFiles": "out"}]}
    with open(f"{tmp_root.replace('file:', '')}/spec.json", "w") as fh:
        json.dump(spec, fh)
    code = main(["run", "--spec", f"{tmp_root}/spec.json", "--base-dir", tmp_root,
                 "--parameters", "lo=2", "--audit", f"{tmp_root}/audit"])
    assert code == 0
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_root}/out").collect()) == [2, 3, 4]
    assert [r.n_rows for r in spark.read.parquet(f"{tmp_root}/audit").collect()] == [3]
