"""Ready-to-run jobs over a data folder of named Parquet tables.

Each function takes a session and the folder holding ``employees.parquet``,
``order_lines.parquet`` and the other input tables, runs one job end to end and
returns its result as a DataFrame. Jobs that store tables write them under a
fresh folder below the session's shared folder (``spark.checkpoint.dir``), so
runs never see each other's tables.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.chains import resolve_roots
from martkit.plans import customers
from martkit.plans import mart as mart_plans
from martkit.plans import order_lines as lines
from martkit.plans import sales
from martkit.plans import orders as order_plans
from martkit.plans import students as students_plans
from martkit.plans import uploads
from martkit.plans.landing import land
from martkit.schemas import ORDER_LINES, PROJECTS
from martkit.session import new_work_dir
from martkit.snapshots import SnapshotTable
from martkit.sources.catalog import BucketedTable
from martkit.sources import files
from martkit.sources.files import read_monthly_folders, write_monthly_folders
from martkit.sources.tables import read_table

# Run date of the mart jobs when the caller gives none.
DEFAULT_AS_OF = dt.date(2025, 1, 31)

# Run dates of the backfill: the last day of each month of 2024.
MONTH_ENDS_2024 = [dt.date(2024, m, calendar.monthrange(2024, m)[1]) for m in range(1, 13)]


def _mart_inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "employees"), read_table(spark, folder, "departments"),
            read_table(spark, folder, "projects"))


def _table(spark: SparkSession, root: str, name: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/{name}", name)


# -- employee mart -----------------------------------------------------------

def employee_mart(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One summary row per employee with a matching department, sorted by key."""
    return mart_plans.employee_mart(*_mart_inputs(spark, folder), as_of)


def refresh_mart(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                 tables: str | None = None) -> DataFrame:
    """Store the mart in ``emp_detail`` with its declared text types; return it read back.

    ``tables`` names the folder of the caller's stored tables, where each run adds a version.
    """
    table = _table(spark, tables or new_work_dir(spark, "refresh-mart"), "emp_detail")
    mart_plans.refresh_mart(table, *_mart_inputs(spark, folder), as_of)
    return table.read()


def projects_by_department(spark: SparkSession, folder: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the stored mart, then total its project counts per department code and name."""
    table = _table(spark, new_work_dir(spark, "dept-report"), "emp_detail")
    mart_plans.refresh_mart(table, *_mart_inputs(spark, folder), as_of)
    return mart_plans.projects_by_department(table.read())


def bonus_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus totals per job over every uploaded employee row, largest first."""
    return mart_plans.bonus_by_job(read_table(spark, folder, "employees"))


def nightly_mart_job(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                     tables: str | None = None) -> DataFrame:
    """The scheduled run: refresh the mart, store both reports, return the department report.

    ``tables`` names the folder of the caller's stored tables, where each run adds a version.
    """
    root = tables or new_work_dir(spark, "nightly")
    stored = {name: _table(spark, root, name)
              for name in ("emp_detail", "dept_project_report", "job_bonus_report")}
    return mart_plans.nightly_mart_job(stored, *_mart_inputs(spark, folder), as_of)


def mart_dropped_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees the mart leaves out because no department matches, with their row counts."""
    return mart_plans.mart_dropped_employees(read_table(spark, folder, "employees"),
                                             read_table(spark, folder, "departments"))


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employees per department code, 0 for empty departments."""
    return mart_plans.department_headcount(read_table(spark, folder, "employees"),
                                           read_table(spark, folder, "departments"))


def buying_group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of current order lines per buying group."""
    return lines.buying_group_revenue(read_table(spark, folder, "order_lines"),
                                      read_table(spark, folder, "customer_accounts"))


# -- checks of the uploaded tables --------------------------------------------

def editor_project_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and coded projects per last editor."""
    return uploads.editor_project_counts(read_table(spark, folder, "projects"))


def employee_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Employee keys on several rows, and whether those rows disagree."""
    return uploads.employee_duplicate_keys(read_table(spark, folder, "employees"))


def projects_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned and the faulty projects as two tables; return every distinct row's verdict."""
    root = new_work_dir(spark, "projects-clean")
    return uploads.store_clean_projects(read_table(spark, folder, "projects"), read_table(spark, folder, "employees"),
                                        _table(spark, root, "projects_clean"),
                                        _table(spark, root, "projects_rejected"))


def department_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Projects in progress and editors per month and department."""
    employees, departments, projects = _mart_inputs(spark, folder)
    return uploads.department_workload(projects, employees, departments)


def customer_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer account, from the first copy and all later deliveries."""
    root = new_work_dir(spark, "account-history")
    return customers.account_history(_table(spark, root, "customer_history"), _table(spark, root, "customers_latest"),
                                     _accounts(spark, folder), read_table(spark, folder, "account_deliveries"))


def items_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders hold each pair of stock items."""
    return lines.items_ordered_together(_lines(spark, folder))


def project_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Project codes carried by more than one different project row."""
    return uploads.project_code_collisions(read_table(spark, folder, "projects"))


def project_date_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Project rows with malformed dates or an edit before creation."""
    return uploads.project_date_checks(read_table(spark, folder, "projects"))


def generate_projects(spark: SparkSession, folder: str, seed: int = 7,
                      as_of: dt.date = DEFAULT_AS_OF, n: int | None = None) -> DataFrame:
    """Append ``n`` generated projects (default: as many as the table holds), and return them."""
    projects = read_table(spark, folder, "projects")
    table = _table(spark, new_work_dir(spark, "generate"), "projects")
    table.create(PROJECTS, if_absent=True)
    table.append(projects)
    n = table.version().num_rows if n is None else n
    added = table.append(uploads.generate_projects(spark, n, seed, as_of), params={"seed": seed})
    return table.read_written(added)


# -- mart versions --------------------------------------------------------------

def mart_restore_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh for two run dates, then roll back to the first refresh as a new version."""
    inputs = _mart_inputs(spark, folder)
    table = _table(spark, new_work_dir(spark, "mart-restore"), "emp_detail")
    good = mart_plans.refresh_mart(table, *inputs, dt.date(2025, 1, 30))
    mart_plans.refresh_mart(table, *inputs, dt.date(2025, 1, 31))
    table.restore(good)
    return table.read()


def mart_backfill(spark: SparkSession, folder: str,
                  run_dates: list[dt.date] | None = None) -> DataFrame:
    """The mart for every month end of 2024, stored per run date."""
    if run_dates is None:
        run_dates = MONTH_ENDS_2024
    path = f"{new_work_dir(spark, 'mart-backfill')}/emp_detail_history"
    history = mart_plans.employee_mart_history(*_mart_inputs(spark, folder), run_dates)
    mart_plans.store_mart_history(history, path, run_dates)
    return mart_plans.read_mart_history(spark, path)


# -- order lines ------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_accounts")


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines whose customer has no account."""
    return lines.orphan_lines(_lines(spark, folder), _accounts(spark, folder))


def order_lines_picking_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Unpicked current lines and their quantity per stock item."""
    return lines.picking_backlog(_lines(spark, folder))


def revenue_by_customer_category(spark: SparkSession, folder: str) -> DataFrame:
    """Current-line revenue per customer category."""
    return lines.revenue_by_customer_category(_lines(spark, folder), _accounts(spark, folder))


def revenue_from_catalog_tables(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Store current lines and accounts by customer as catalog tables, and total revenue per category from these."""
    root = new_work_dir(spark, "by-customer")
    run = root.rsplit("-", 1)[-1]
    stored = []
    for name, rows in (("order_lines", lines.current_lines(_lines(spark, folder), ["customer_id", "quantity", "unit_price"])),
                       ("accounts", _accounts(spark, folder).select("customer_id", "customer_category"))):
        table = BucketedTable(spark, f"{name}_by_customer_{run}", "customer_id", buckets)
        table.create(rows.schema, f"{root}/{name}")
        table.insert(rows)
        stored.append(table.read())
    return lines.revenue_by_customer_category(*stored, current=True)


def customer_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Current-line revenue per customer and month of the last edit."""
    return lines.customer_monthly_revenue(_lines(spark, folder))


def stock_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines and quantity per stock item, largest quantity first."""
    return lines.stock_item_totals(_lines(spark, folder))


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and current lines for every account, 0 when it has none."""
    return lines.customer_order_counts(_lines(spark, folder), _accounts(spark, folder))


def bill_to_root_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The paying root account of every customer and the length of its bill-to chain."""
    return resolve_roots(_accounts(spark, folder), "customer_id", "bill_to_customer_id")


def revenue_by_billing_root(spark: SparkSession, folder: str) -> DataFrame:
    """Current-line revenue per paying root account."""
    roots = resolve_roots(_accounts(spark, folder), "customer_id", "bill_to_customer_id")
    return lines.revenue_by_billing_root(_lines(spark, folder), roots)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers new in a month ordered in each later month."""
    return order_plans.customer_retention(_lines(spark, folder))


def invoice_run(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice every completely picked order to the account that pays; orders held back say why."""
    root = new_work_dir(spark, "invoices")
    return order_plans.invoice_run(_table(spark, root, "invoices"), _table(spark, root, "invoices_held"), _lines(spark, folder),
                                   bill_to_root_accounts(spark, folder))


def approx_distinct_customers_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per stock item."""
    return lines.approx_distinct_customers_per_item(_lines(spark, folder))


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of quantity per stock item."""
    return lines.approx_quantity_quantiles(_lines(spark, folder))


def approx_top_stock_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stock items on the most order line rows."""
    return lines.top_stock_items(_lines(spark, folder), 10)


def sample_order_lines(spark: SparkSession, folder: str, fraction: float = 0.01,
                       seed: int = 11) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the order line rows."""
    return lines.sample_rows(_lines(spark, folder), fraction, seed)


def rejected_lines_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct lines per failed order line check."""
    return lines.rejected_by_reason(_lines(spark, folder))


def customer_credit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Open order value against the credit limit of every account that has one."""
    return lines.credit_exposure(_lines(spark, folder), _accounts(spark, folder))


def late_order_line_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Order line rows that arrived more than an hour behind the latest edit seen."""
    return lines.late_arrivals(_lines(spark, folder))


def sales_facts(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Store one row per current line with its amount and the account version in force, in ``sales_facts``."""
    history = customers.account_versions(_accounts(spark, folder), read_table(spark, folder, "account_deliveries"))
    table = _table(spark, tables or new_work_dir(spark, "sales"), "sales_facts")
    return land(table, sales.sales_facts(_lines(spark, folder), history))


def order_lines_price_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Price of every current line, taken from the item's last readable one where its own can't be read."""
    return sales.repair_prices(_lines(spark, folder)).select("order_line_id", "stock_item_id", "price", "price_source")


def order_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct order line row."""
    return lines.dedup(_lines(spark, folder))


def order_lines_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines in ``order_lines_clean`` and ``order_lines_rejected``; return every row's verdict."""
    root = new_work_dir(spark, "validate")
    return lines.store_checked(_lines(spark, folder), _table(spark, root, "order_lines_clean"),
                               _table(spark, root, "order_lines_rejected"))


def order_lines_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed lines into ``order_lines_current``, then merge them again."""
    table = _table(spark, new_work_dir(spark, "upsert"), "order_lines_current")
    order_lines = _lines(spark, folder)
    lines.upsert_load(table, order_lines, load_id="all-rows")
    lines.upsert_load(table, order_lines, load_id="all-rows")
    return table.read()


def order_lines_monthly_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines to one folder per edit month and read the folder back."""
    path = f"{new_work_dir(spark, 'monthly')}/order_lines_by_month"
    write_monthly_folders(_lines(spark, folder), path, "last_edited_when")
    return read_monthly_folders(spark, path, ORDER_LINES)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the files of the month-partitioned order line folder."""
    path = f"{new_work_dir(spark, 'inventory')}/order_lines_by_month"
    write_monthly_folders(_lines(spark, folder), path, "last_edited_when")
    return files.file_inventory(spark, path)


# -- the student change demo ---------------------------------------------------------

def _students(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "students")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_changes")


def _loaded_students(spark: SparkSession, folder: str, label: str) -> SnapshotTable:
    table = _table(spark, new_work_dir(spark, label), "students")
    students_plans.load_students(table, _students(spark, folder))
    return table


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Load the students as a versioned table and raise the values of names starting with T."""
    table = _loaded_students(spark, folder, "update")
    table.overwrite(students_plans.raise_t_names(table.read()), operation="UPDATE")
    return table.read()


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Load the students as a versioned table and delete values over 6."""
    table = _loaded_students(spark, folder, "delete")
    table.overwrite(students_plans.drop_high_values(table.read()), operation="DELETE")
    return table.read()


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the students as a versioned table and merge change batch 1."""
    table = _loaded_students(spark, folder, "merge")
    merged = students_plans.merge_batch(table.read(), _changes(spark, folder), 1)
    table.overwrite(merged, operation="MERGE", params={"batch_id": 1})
    return table.read()


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Create a versioned student table and store all students as version 1."""
    return _loaded_students(spark, folder, "snapshot").read()


def _three_versions(spark: SparkSession, folder: str, label: str) -> SnapshotTable:
    table = _loaded_students(spark, folder, label)
    table.overwrite(students_plans.raise_t_names(table.read()), operation="UPDATE")
    table.overwrite(students_plans.drop_high_values(table.read()), operation="DELETE")
    return table


def read_as_of_version(spark: SparkSession, folder: str, version: int = 2) -> DataFrame:
    """Read version ``version`` of the student table after an update and a delete."""
    return _three_versions(spark, folder, "as-of").read(version)


def restore_version(spark: SparkSession, folder: str, version: int = 2) -> DataFrame:
    """Wipe the student table, then restore version ``version`` as a new version."""
    table = _three_versions(spark, folder, "restore")
    table.delete_all()
    table.restore(version)
    return table.read()


def delete_all(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the student table as a new version, keeping its columns."""
    table = _loaded_students(spark, folder, "delete-all")
    table.delete_all()
    return table.read()


def _demo_table(spark: SparkSession, folder: str, label: str) -> SnapshotTable:
    table = _table(spark, new_work_dir(spark, label), "students")
    students_plans.change_and_recover(table, _students(spark, folder), _changes(spark, folder))
    return table


def students_change_and_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole change demo and return the restored table."""
    return _demo_table(spark, folder, "change-demo").read()


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of the change demo's table, newest first."""
    return _demo_table(spark, folder, "history").history()


def table_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Location, current version, files, bytes and rows of the change demo's table."""
    return _demo_table(spark, folder, "detail").detail()


def apply_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every change batch in order, one version per batch."""
    table = _table(spark, new_work_dir(spark, "batches"), "students")
    return students_plans.apply_change_batches(table, _students(spark, folder),
                                               _changes(spark, folder))


def students_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every state of the student table, from before the first change batch to after the last, as one table."""
    path = f"{new_work_dir(spark, 'students-history')}/students_history"
    students_plans.student_history(_students(spark, folder), _changes(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
