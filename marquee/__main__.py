"""Run a job from the command line.

    python -m marquee list
    python -m marquee run filmography /data/landing /data/out/filmography

``run`` executes the job on the landing folder and saves its result as a new
Parquet table at the output path. Jobs are the ``*_job`` functions of the
plan and streaming modules, named without the suffix.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from marquee import plans, streaming
from marquee.session import build_session


def jobs() -> dict:
    """Job name to function, for every ``*_job`` function in the plan and streaming modules."""
    found = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.endswith("_job") and fn.__module__ == module.__name__:
                    found[name[:-len("_job")]] = fn
    return dict(sorted(found.items()))


def describe(fn) -> str:
    """First docstring line of a job, or of the DataFrame-level function it wraps."""
    doc = inspect.getdoc(fn)
    if not doc:
        module = sys.modules[fn.__module__]
        inner = getattr(module, fn.__name__[:-len("_job")], None)
        doc = inspect.getdoc(inner) if inspect.isfunction(inner) else None
    return doc.splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and save its result")
    run.add_argument("job")
    run.add_argument("landing", help="folder of landing tables (<name>.parquet)")
    run.add_argument("output", help="new folder for the result (Parquet)")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:36s} {describe(fn)}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m marquee list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    available[args.job](spark, args.landing).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
