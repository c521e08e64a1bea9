"""Run a job from the command line.

    python -m opticart list
    python -m opticart run brand_profitability /data/tables --out /data/reports/brand_profitability
    python -m opticart run warranty_rollup /data/tables --show 20

Jobs are the ``(spark, tables_dir)`` entry points of ``opticart.jobs``, ``opticart.plans.maintenance``,
``opticart.plans.suite`` and ``opticart.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import inspect

from opticart import jobs
from opticart.plans import maintenance, suite
from opticart.streaming import jobs as streaming_jobs

MODULES = (jobs, maintenance, suite, streaming_jobs)
ALIASES = {"load_raw_tables": suite.load_raw_tables_job, "run_report_suite": suite.report_suite_job}


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    found = {n: f for n, f in found.items() if f not in ALIASES.values()}
    found.update(ALIASES)
    return dict(sorted(found.items()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="opticart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="e.g. local[*]; leave unset under spark-submit")
    args = parser.parse_args(argv)

    table = available()
    if args.command == "list":
        for name, fn in table.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from opticart.session import build_session

    spark = build_session(args.master, shuffle_partitions=None if args.master is None else 8)
    result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
