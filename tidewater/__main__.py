"""Command line: ``python -m tidewater list`` or ``python -m tidewater run NAME DATA_DIR [--out PATH]``."""

from __future__ import annotations

import argparse

from tidewater.catalog import JOBS
from tidewater.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, (job, sql) in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:32s} {doc}")
        return
    spark = build_session(args.master)
    df = JOBS[args.name][0](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
