"""Run one shoplens job and write its result.

    python -m shoplens sales.area_daily_sales /data/tables /out/area_daily_sales

On a cluster, ship the package with ``spark-submit --py-files shoplens.zip``
and submit this file (``shoplens/__main__.py``) with the same arguments.

The job is named ``<module>.<function>`` within :mod:`shoplens.plans`
(sales, traffic, store, lookups, reports, streams). The output path must not
exist yet; the result is written there as Parquet (or ``--format json``).
"""

from __future__ import annotations

import argparse
import importlib

from shoplens.session import build_session

MODULES = ("sales", "traffic", "store", "lookups", "reports", "streams")


def resolve(name: str):
    """The job function named ``<module>.<function>`` in :mod:`shoplens.plans`."""
    module_name, _, function = name.partition(".")
    if module_name not in MODULES or not function:
        raise SystemExit(f"job must be one of <{'|'.join(MODULES)}>.<function>, not {name!r}")
    module = importlib.import_module(f"shoplens.plans.{module_name}")
    job = getattr(module, function, None)
    if job is None or not callable(job) or function.startswith("_"):
        raise SystemExit(f"no job {function!r} in shoplens.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. sales.area_daily_sales")
    parser.add_argument("data_dir", help="folder holding order_log.parquet, view_log.parquet, ...")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"shoplens {args.job}")
    job(spark, args.data_dir).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
