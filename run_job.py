"""Runs one job and stores its result: ``spark-submit run_job.py top_skills /data/jobs /data/results/top_skills``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hirelens.plans import dashboard, feeds, insights, landing, streams
from hirelens.session import build_session
from hirelens.sources.sinks import write_table


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by its name: the public functions of ``(spark, tables_dir)`` and optional settings."""
    found = {}
    for module in (dashboard, feeds, insights, landing, streams):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            first, *settings = list(inspect.signature(job).parameters.values())[1:] or [None]
            if job.__module__ == module.__name__ and not name.startswith("_") and getattr(first, "name", "") == "tables_dir" and all(
                p.default is not p.empty for p in settings
            ):
                found[name] = job
    return found


def main(arguments: Sequence[str] | None = None) -> bool:
    """Run the job that ``arguments`` name; whether it had rows to write."""
    known = jobs()
    parser = argparse.ArgumentParser(description=__doc__, epilog="Jobs: " + ", ".join(sorted(known)))
    parser.add_argument("job", choices=sorted(known), metavar="job", help="name of the job")
    parser.add_argument("tables_dir", help="folder of the input tables")
    parser.add_argument("output", help="folder for the result; an earlier result there is replaced, an empty one writes nothing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    given = parser.parse_args(arguments)
    spark = build_session()
    written = write_table(known[given.job](spark, given.tables_dir), given.output, given.format)
    print(f"{given.job}: " + (f"written to {given.output}" if written else "no rows, nothing written"))
    return written


if __name__ == "__main__":
    main()
