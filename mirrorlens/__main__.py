"""Run one named job and write its result.

    python -m mirrorlens JOB TABLES_ROOT OUTPUT [--format parquet|json|orc]
        [--from TIME] [--to TIME] [--zone ZONE]
    spark-submit --py-files mirrorlens.zip mirrorlens/__main__.py JOB TABLES_ROOT OUTPUT

``JOB`` is a function name of :mod:`mirrorlens.jobs` (for example
``change_report`` or ``offsite_missing_stats``), ``TABLES_ROOT`` the folder
holding ``<table>.parquet`` inputs and ``OUTPUT`` a new folder for the result
(an existing one is an error, so earlier results are never replaced).
The report jobs take a time window, ``--from`` (inclusive) to ``--to``
(exclusive); times without an offset are wall times in ``--zone``.
Settings such as the master, ``spark.sql.shuffle.partitions`` and
``spark.checkpoint.dir`` come from the launcher.
"""

from __future__ import annotations

import argparse
import inspect

from mirrorlens import jobs
from mirrorlens.operators.history import parse_time
from mirrorlens.session import build_session


def job_names() -> list[str]:
    """Names of the jobs: public functions of ``jobs`` taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mirrorlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_root")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    parser.add_argument("--from", dest="from_ts", metavar="TIME")
    parser.add_argument("--to", dest="to_ts", metavar="TIME")
    parser.add_argument("--zone", default="UTC", help="IANA time zone, such as Europe/Paris")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    window = {k: parse_time(v, args.zone) for k in ("from_ts", "to_ts") if (v := getattr(args, k))}
    if not window.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no time window")
    spark = build_session(app_name=f"mirrorlens-{args.job}")
    result = job(spark, args.tables_root, **window)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
