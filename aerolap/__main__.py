"""Run one analysis from the command line.

    python -m aerolap JOB DATA_DIR [--output PATH] [--show N] [--param NAME=VALUE ...]

Without ``--output`` the first N rows are printed; with it the whole result is
written as Parquet (failing if PATH exists).  Parameters are passed to the job
as Python literals, for example ``--param years=[2007,2017] --param k=5``.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from aerolap import jobs
from aerolap.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        name, _, text = item.partition("=")
        try:
            params[name] = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            params[name] = text
    return params


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m aerolap", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_dir", help="folder holding ontime.parquet and the lookups")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE job parameter")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"aerolap-{args.job}")
    result = table[args.job](spark, args.data_dir, **parse_params(args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
