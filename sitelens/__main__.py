"""Command line: ``python -m sitelens JOB ROOT [--out PATH] [--show N]``.

Runs one job on the tables under ROOT in a local session, then writes the
result as Parquet to PATH or prints its first N rows.  The job's intermediate
tables are deleted at the end.
"""

from __future__ import annotations

import argparse
import sys

from sitelens.jobs import JOBS
from sitelens.session import local_session, release_intermediates


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sitelens", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    with release_intermediates(spark):
        df = JOBS[args.job](spark, args.root)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
