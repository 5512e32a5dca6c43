"""Run one job from the command line and write its result as Parquet.

    python -m digisales digital_sales_mart /data/in /data/out/mart --as-of 2026-06-30 --master "local[8]"

On a cluster, ship the package with ``--py-files`` and pass this file to
``spark-submit`` with the same arguments and ``--conf spark.checkpoint.dir=``
naming shared storage.  The run date is today unless given.  Jobs that write tables
keep them in ``--database`` at ``--location``, which later runs go on with.  An input
that does not conform to its declared schema stops the run.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from digisales import jobs
from digisales.session import build_session
from digisales.sources.store import TableStore


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and name != "inputs"
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and "earlier" not in inspect.signature(fn).parameters
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="digisales", description="Run a digisales job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet for the inputs")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
    parser.add_argument("--database", default=None, help="database that a writing job keeps its tables in")
    parser.add_argument("--location", default=None, help="shared folder of that database")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(f"digisales-{args.job}", master=args.master)
    fn = getattr(jobs, args.job)
    takes = inspect.signature(fn).parameters
    kwargs = {"as_of": args.as_of or _dt.date.today().isoformat()} if "as_of" in takes else {}
    if args.database:
        if "store" not in takes or not args.location:
            parser.error("--database needs --location and a job that writes tables")
        kwargs["store"] = TableStore(spark, args.database, args.location)
    fn(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
