"""Command line: ``python -m tillroll`` (or through ``spark-submit``).

    publish DATA_DIR STORE_ROOT [--format parquet|json]
        Load DATA_DIR/invoice_lines.parquet into STORE_ROOT, reconcile and
        publish the six reports; prints the rows written per collection.
    run JOB DATA_DIR OUT
        Run any job of ``tillroll.jobs`` and write its result to OUT (Parquet).

The session comes from the environment (``spark-submit`` settings);
``spark.checkpoint.dir`` must name a shared folder.
"""

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish")
    pub.add_argument("data_dir")
    pub.add_argument("store_root")
    pub.add_argument("--format", default="parquet")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    args = parser.parse_args(argv)

    from tillroll import jobs
    from tillroll.plans import publish
    from tillroll.session import scratch_path
    from tillroll.sources import store
    from tillroll.sources.tables import read_lines

    spark = SparkSession.builder.appName("tillroll").getOrCreate()
    if args.command == "publish":
        target = store.CollectionStore(root=args.store_root, format=args.format)
        out = publish.load_and_publish(read_lines(spark, args.data_dir), target, scratch_path(spark, "staging"))
        for row in out.collect():
            print(f"{row.report}\t{row.collection}\t{row.rows}")
        return 0
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
