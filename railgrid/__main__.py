"""Run one query from the command line.

    python -m railgrid QUERY FEED_DIR [--store DIR] [--out PATH] [--show N]

FEED_DIR is a folder of raw tables or a store that a load has filled. ``--store``
names the folder that a load writes to. Without ``--out`` the first N rows are shown; with it the result is written
as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from railgrid.catalog import QUERY_NAMES, query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railgrid", description="Run a railgrid query over a feed folder.")
    parser.add_argument("query", choices=QUERY_NAMES)
    parser.add_argument("feed_dir", help="folder holding one <table>.parquet per feed table, a store, or the text files of text_folder_load")
    parser.add_argument("--store", help="store folder that a load writes to")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"railgrid-{args.query}").getOrCreate()
    result = query(args.query)(spark, args.feed_dir, **({"store_dir": args.store} if args.store else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
        left_out = result.offset(args.show).count()
        if left_out:
            print(f"{left_out} more rows not shown; --show or --out gives them")


if __name__ == "__main__":
    main()
