"""Run one corpusflow job from the command line.

    python -m corpusflow survey_texts --tables /data/tables --master "local[*]" --show 5
    spark-submit --py-files corpusflow.zip corpusflow/__main__.py sync_all_collections \
        --tables /data/tables --out /data/runs/today

The job's result is written as Parquet to ``--out`` (or shown), and the row
count is printed.  Outputs of jobs with side effects go under the store
(``--store``, else ``spark.corpusflow.store``, else the checkpoint folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from corpusflow.session import STORE_SETTING, build_session

JOB_MODULES = ("changes", "texts", "documents", "corpus", "dumps", "sync", "streams", "search", "reports", "recovery")


def jobs() -> dict:
    """Every job of ``corpusflow.plans`` taking ``(spark, tables_dir)``."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"corpusflow.plans.{name}")
        for attr, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not attr.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir") \
                    and fn.__annotations__.get("return") == "DataFrame":
                found[attr] = fn
    return found


def main(argv=None) -> None:
    """Parse the command line, run the job and report its row count."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="corpusflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder of the input Parquet tables, or catalog:SCHEMA")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--store", help="shared folder for stores and exports")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--query", help="what to search for (semantic_top_k)")
    args = parser.parse_args(argv)
    asks = "query" in inspect.signature(available[args.job]).parameters
    if asks and not args.query:
        parser.error(f"{args.job} needs --query")
    extra = {STORE_SETTING: args.store} if args.store else {}
    spark = build_session(args.master, app_name=f"corpusflow-{args.job}", extra=extra)
    result = available[args.job](spark, args.tables, **({"query": args.query} if asks else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
