"""Command line entry for scheduled runs: ``python -m martkit nightly ...``."""

from __future__ import annotations

import argparse
import datetime as dt

from martkit.plans import mart as mart_plans
from martkit.session import build_session
from martkit.snapshots import SnapshotTable
from martkit.sources.tables import read_table

MART_TABLES = ("emp_detail", "dept_project_report", "job_bonus_report")


def nightly(data: str, tables: str, as_of: dt.date | None, master: str | None = None) -> int:
    """Refresh the stored mart and both reports under ``tables`` from the inputs in ``data``."""
    spark = build_session(master)
    inputs = [read_table(spark, data, name) for name in ("employees", "departments", "projects")]
    stored = {name: SnapshotTable(spark, f"{tables.rstrip('/')}/{name}", name)
              for name in MART_TABLES}
    report = mart_plans.nightly_mart_job(stored, *inputs, as_of or dt.date.today())
    return report.count()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="martkit")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("nightly", help="refresh the employee mart and its reports")
    run.add_argument("--data", required=True, help="folder with employees, departments, projects")
    run.add_argument("--tables", required=True, help="folder holding the stored tables")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                     help="run date (default: today)")
    run.add_argument("--master", default=None, help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)
    rows = nightly(args.data, args.tables, args.as_of, args.master)
    print(f"dept_project_report: {rows} rows")
    return 0
