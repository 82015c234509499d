"""Run one job over a data folder and write its result as Parquet.

    python -m nowcast series.rolling_features /data/audience /out/rolling_features
    python -m nowcast features.feature_table_by_origin /data/audience /out/features --master yarn

The job is ``<module>.<function>`` of :mod:`nowcast.jobs`; the output path must not exist.
"""

from __future__ import annotations

import argparse
import importlib

from nowcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m nowcast", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, for example series.rolling_features")
    parser.add_argument("data_dir", help="folder holding the tables, one Parquet file each")
    parser.add_argument("out", help="output path for the job's result (must not exist)")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"nowcast.jobs.{module_name}"), function_name)
    spark = build_session(args.master, f"nowcast {args.job}")
    try:
        job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
