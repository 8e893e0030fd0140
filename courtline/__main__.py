"""Run one job from the command line.

    python -m courtline yearly_report /data/tennis --checkpoint-dir /shared/ck
    python -m courtline raw_counts /data/tennis --out /reports/raw_counts --format csv

Without ``--out`` the result is printed; with it, it is written (Parquet by
default), replacing the target.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from courtline.plans import jobs
from courtline.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith(("_", "read_")) or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") in ("DataFrame", jobs.DataFrame):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m courtline", description="Run a courtline job.")
    parser.add_argument("job", nargs="?", help="job name; omit with --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding point_rows.parquet and the other tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and written tables")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--out", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job ({', '.join(names)}) and a data folder")

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(
        app_name=f"courtline-{args.job}",
        master=args.master,
        shuffle_partitions=args.shuffle_partitions,
        extra_conf=extra,
    )
    try:
        result = getattr(jobs, args.job)(spark, args.data_dir)
        if args.out:
            writer = result.write.mode("overwrite")
            if args.format == "csv":
                writer = writer.option("header", True)
            getattr(writer, args.format)(args.out)
        else:
            result.show(args.rows, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
