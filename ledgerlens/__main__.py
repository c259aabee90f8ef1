"""Command line: ``python -m ledgerlens run NAME --tables DIR --out PATH`` runs one
analysis and writes its result as Parquet; ``python -m ledgerlens refresh``
runs the whole pipeline from landed files."""

from __future__ import annotations

import argparse
import sys

from ledgerlens import jobs
from ledgerlens.plans.quality import DataQualityError, enforce_gate
from ledgerlens.session import builder


def _job_names() -> list[str]:
    return sorted(
        n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one analysis over a folder of tables")
    run.add_argument("name", choices=_job_names())
    run.add_argument("--tables", required=True, help="folder holding txn_log, complaint_feed, macro_obs (Parquet)")
    run.add_argument("--out", help="write the result here as Parquet; otherwise print it")
    ref = sub.add_parser("refresh", help="ingest, transform, load and report")
    ref.add_argument("--transactions", required=True)
    ref.add_argument("--complaints", required=True)
    ref.add_argument("--macro", required=True, help="folder of <SERIES>.csv files, or a Parquet long table with --macro-table")
    ref.add_argument("--macro-table", action="store_true")
    ref.add_argument("--format", choices=["csv", "parquet"], help="format of the transaction and complaint inputs")
    ref.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = builder(args.master).getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.name)(spark, args.tables)
        gate = args.name == "quality_gate_report"
        if gate:
            df = df.cache()  # a few rows, shown first and then judged
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        if gate:
            try:
                enforce_gate(df)
            except DataQualityError as failed:
                print(failed, file=sys.stderr)
                return 1
        return 0
    from ledgerlens.plans.refresh import RefreshFailed, RefreshInputs, refresh_all

    inputs = RefreshInputs(
        args.transactions, args.complaints, args.macro, macro_is_folder=not args.macro_table,
        transactions_format=args.format, complaints_format=args.format,
    )
    try:
        result = refresh_all(spark, inputs, args.out)
    except RefreshFailed as failed:
        failed.result.log(spark).show(truncate=False)
        print(failed, file=sys.stderr)
        return 1
    result.log(spark).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
