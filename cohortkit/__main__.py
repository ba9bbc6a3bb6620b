"""Run a cohort job over a folder of input tables from the command line.

    python -m cohortkit attrition_funnel /data/claims
    python -m cohortkit cohort_patient_flags /data/claims --out /data/out/flags
    python -m cohortkit --list
    python -m cohortkit attrition_by_drug_list /data/claims --explain

Results are shown (up to --show rows) or, with --out, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortkit.plans import approx, comparison, funnel, incremental, quality, reports, steps
from cohortkit.session import build_session

MODULES = (funnel, steps, comparison, reports, quality, approx, incremental)


def jobs() -> dict[str, object]:
    """Every job of the form NAME_job(spark, data_dir) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn):
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding NAME.parquet input tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from --list and a data folder")

    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
