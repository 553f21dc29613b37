"""Command line: run a named job over a folder of tables and write or preview its result.

    python -m tidemark <job> <tables-folder> [--out PATH] [--rows N]

Without ``--out`` the first rows are printed; nothing is collected whole.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import get_session
from tidemark.sources.sinks import preview

_PLAN_MODULES = ("sensor_jobs", "click_jobs", "card_jobs", "topic_jobs", "score_jobs",
                 "number_jobs", "text_jobs", "custom_jobs")


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in _PLAN_MODULES:
        plans = importlib.import_module(f"tidemark.plans.{module}")
        job = getattr(plans, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = get_session(f"tidemark-{args.job}")
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        preview(result, args.job, args.rows)


if __name__ == "__main__":
    main()
