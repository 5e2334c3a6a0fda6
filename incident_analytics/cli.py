"""Run one analysis from the command line.

    python -m incident_analytics list
    python -m incident_analytics run weapon_station_distance /data/root
    python -m incident_analytics run top_closure_areas /data/root --out /results/top
    python -m incident_analytics run lookup_zip_income /data/root --set zip_code=90012
    python -m incident_analytics from-files /raw /warehouse --out /results/all

``from-files`` reads the original files, ``<source>.csv`` and ``mo_codes.txt`` in
one folder, writes them as tables and runs the main analyses on these tables.

With ``--out`` the result is written as Parquet (replacing earlier output);
otherwise the first rows are printed.  Under ``spark-submit`` the cluster's
session settings apply; ``--master`` is only for local use.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.plans import (
    assaults, closure, comparisons, counts, export, incidents, income, ingest, mo_codes, patterns,
    profiles, stations, versions, weapons,
)
from incident_analytics.schemas import CENSUS, CRIMES_NEW, CRIMES_OLD, INCOME, MO_CODES, STATIONS
from incident_analytics.sources.files import write_table
from incident_analytics.streaming import jobs

_MODULES = [assaults, closure, comparisons, counts, export, incidents, income, ingest, mo_codes, patterns,
            profiles, stations, versions, weapons, jobs]


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>(spark, root)`` of the analysis modules, by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with the value as JSON, or as text if it is none."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="incident_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("root", help="folder holding the source tables")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", type=parameter,
                     help="a parameter of the analysis, e.g. k=5; lists as JSON")
    files = sub.add_parser("from-files", help="ingest original files and analyse them")
    files.add_argument("raw", help="folder holding the original files")
    files.add_argument("tables", help="folder for the ingested tables")
    for command in (run, files):
        command.add_argument("--out", help="write the result as Parquet here")
        command.add_argument("--rows", type=int, default=20, help="rows to print without --out")
        command.add_argument("--master", help="Spark master for local runs, e.g. local[*]")
    args = parser.parse_args(argv)

    table = analyses()
    if args.command == "list":
        for name in table:
            print(name)
        return
    if args.command == "run" and args.name not in table:
        parser.error(f"unknown analysis {args.name!r}; see 'list'")
    builder = SparkSession.builder.appName(f"incident-analytics {args.command}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.command == "run":
        result = table[args.name](spark, args.root, **dict(args.set))
    else:
        paths = {name: f"{args.raw.rstrip('/')}/{name}.{'txt' if name == MO_CODES else 'csv'}"
                 for name in (CRIMES_OLD, CRIMES_NEW, STATIONS, MO_CODES, CENSUS, INCOME)}
        result = export.analyses_from_files(spark, paths, args.tables)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
