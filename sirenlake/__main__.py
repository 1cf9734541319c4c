"""Run one named analysis over a folder of stored tables.

    python -m sirenlake list
    python -m sirenlake ANALYSIS TABLES_DIR [--show N] [--output PATH]

Under ``spark-submit`` the session takes the cluster's settings; the
recommended ones are added only where the cluster sets none.  With
``--output`` the result is written as Parquet (replacing the folder),
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sirenlake.plans.catalog import analyses
from sirenlake.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("sirenlake").getOrCreate()
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        # Keys the launch configuration sets are left as they are.
        if not launched.contains(key) and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sirenlake", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", help="analysis name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    table = analyses()
    if args.analysis == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.analysis not in table or not args.tables_dir:
        parser.error(f"unknown analysis {args.analysis!r} or missing tables_dir; try 'list'")
    spark = _session()
    result = table[args.analysis](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
