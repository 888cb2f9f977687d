"""Run one job from the command line.

    python -m loomix text_jobs.ranked_word_count /data/tables --show 20
    python -m loomix cell_jobs.cell_store_sync /data/tables --out /data/out/cells

The job is named as ``<module>.<function>`` of ``loomix.plans``; its result
is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from loomix.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m loomix")
    parser.add_argument("job", help="module.function in loomix.plans, e.g. text_jobs.ranked_word_count")
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args()

    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"loomix.plans.{module}"), func)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
