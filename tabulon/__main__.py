"""Command line: run one named job as a batch submission.

    PYTHONPATH=. spark-submit --py-files tabulon.zip tabulon/__main__.py JOB --data DIR [--seed N] [--out PATH]
    python -m tabulon JOB --data DIR [--seed N] [--out PATH]

The job reads its tables from DIR, stores what it stores under the session's
``spark.checkpoint.dir`` and, with ``--out``, writes its result as Parquet;
otherwise it prints the result.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from tabulon.plans import jobs

    parser = argparse.ArgumentParser(prog="tabulon", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    table = jobs()
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--seed", type=int, default=None, help="seed of every random draw and fit")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tabulon {args.job}").getOrCreate()
    job = table[args.job]
    kwargs = {}
    if args.seed is not None and "seed" in inspect.signature(job).parameters:
        kwargs["seed"] = args.seed
    result = job(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
