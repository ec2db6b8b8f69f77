"""Run one named question: ``python -m flightlens.plans.run NAME DATA_DIR [--out PATH] [--format parquet]``.

Without ``--out`` the first rows are shown; with it the whole result is
written to a new folder.
"""

from __future__ import annotations

import argparse

from flightlens.plans.catalog import QUESTIONS
from flightlens.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one flightlens question.")
    parser.add_argument("name", choices=sorted(QUESTIONS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = QUESTIONS[args.name](spark, args.data_dir)
    if args.out:
        df.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
