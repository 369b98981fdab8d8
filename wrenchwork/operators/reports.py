"""Tax, profitability, stock and turnaround reports.

Each report is a declarative aggregate: filters reach the Parquet scan, partial sums run
before the shuffle, and lines are summed per parent before any join so rows never multiply.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.dates import as_date, month_bounds, month_of
from wrenchwork.functions.money import line_value, money_sum
from wrenchwork.functions.text import blank

# VAT rate applied to invoice subtotals and eligible expenses.
VAT_RATE = Decimal("0.05")
# Expense categories that carry no input VAT (compared exactly, case and spaces matter).
VAT_EXEMPT_CATEGORIES = ("Salaries", "Rent")
UNCATEGORIZED = "Uncategorized"


def _in_period(col: str, first: dt.date, last: dt.date) -> Column:
    return F.col(col).between(F.lit(first), F.lit(last))


def vat_return(
    invoices: DataFrame,
    expenses: DataFrame,
    year: int,
    month: int,
    rate: Decimal = VAT_RATE,
    exempt: tuple[str, ...] = VAT_EXEMPT_CATEGORIES,
) -> DataFrame:
    """One row: output VAT on every invoice of the month less input VAT on eligible expenses.

    Unpaid invoices count, the stored ``tax_amount`` is ignored and nothing is rounded. A null
    category is eligible; only the exact exempt names are not.
    """
    first, last = month_bounds(year, month)
    sales = invoices.filter(_in_period("date_issued", first, last)).agg(
        money_sum("subtotal").alias("invoice_total")
    )
    eligible = F.col("category").isNull() | ~F.col("category").isin(*exempt)
    costs = expenses.filter(_in_period("date", first, last)).agg(
        money_sum(F.when(eligible, F.col("amount"))).alias("vat_eligible_expenses"),
        money_sum("amount").alias("total_expenses"),
    )
    r = F.lit(rate).cast("decimal(3,2)")
    out = sales.crossJoin(costs)  # two one-row aggregates
    output_vat = (F.col("invoice_total") * r).cast("decimal(24,4)")
    input_vat = (F.col("vat_eligible_expenses") * r).cast("decimal(24,4)")
    return out.select(
        F.lit(f"{year:04d}-{month:02d}").alias("period"),
        "invoice_total",
        output_vat.alias("output_vat"),
        "vat_eligible_expenses",
        input_vat.alias("input_vat"),
        (output_vat - input_vat).cast("decimal(25,4)").alias("net_vat"),
        "total_expenses",
    )


def vat_invoice_register(invoices: DataFrame, year: int, month: int) -> DataFrame:
    """The invoices issued in the VAT month, paid or not."""
    first, last = month_bounds(year, month)
    return invoices.filter(_in_period("date_issued", first, last)).select("id", "inv_num", "subtotal", "date_issued")


def expense_breakdown(expenses: DataFrame, year: int, month: int) -> DataFrame:
    """The month's expenses summed per stored category; null and empty become Uncategorized."""
    first, last = month_bounds(year, month)
    category = F.when(blank(F.col("category")), F.lit(UNCATEGORIZED)).otherwise(F.col("category"))
    return (
        expenses.filter(_in_period("date", first, last))
        .groupBy(category.alias("category"))
        .agg(money_sum("amount").alias("amount"))
    )


def months_back(day: dt.date, months: int) -> dt.date:
    """``day`` moved back by whole months, clamped to the month's last day (as add_months)."""
    total = day.year * 12 + day.month - 1 - months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def monthly_pnl(invoices: DataFrame, expenses: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Revenue, expenses and profit per month after ``as_of`` less twelve months.

    The bound is exclusive and there is no upper bound, so the first month is partial and
    months after ``as_of`` appear. A month shows when either side has rows.
    """
    since = months_back(as_date(as_of), 12)
    revenue = (
        invoices.filter(F.col("paid") & (F.col("date_issued") > F.lit(since)))
        .groupBy(month_of("date_issued").alias("month"))
        .agg(F.sum("subtotal").alias("revenue"))
    )
    spent = (
        expenses.filter(F.col("date") > F.lit(since))
        .groupBy(month_of("date").alias("month"))
        .agg(F.sum("amount").alias("expenses"))
    )
    zero = F.lit(Decimal("0.00"))
    return (
        revenue.join(spent, "month", "full_outer")
        .select(
            "month",
            F.coalesce("revenue", zero).cast("decimal(20,2)").alias("revenue"),
            F.coalesce("expenses", zero).cast("decimal(20,2)").alias("expenses"),
        )
        .withColumn("profit", (F.col("revenue") - F.col("expenses")).cast("decimal(21,2)"))
        .orderBy("month")
    )


def paid_revenue_by_job(invoices: DataFrame) -> DataFrame:
    """Sum of paid subtotals per job id (one row per job with a paid invoice)."""
    return invoices.filter(F.col("paid")).groupBy("job_id").agg(F.sum("subtotal").alias("paid_revenue"))


def staff_productivity(staff: DataFrame, jobs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per staff row: jobs assigned in any status and all-time paid revenue of those jobs."""
    per_job = jobs.filter(F.col("staff_id").isNotNull()).select(F.col("id").alias("job_id"), "staff_id")
    per_staff = (
        per_job.join(paid_revenue_by_job(invoices), "job_id", "left")
        .groupBy("staff_id")
        .agg(F.count("job_id").alias("jobs_count"), F.sum("paid_revenue").alias("revenue"))
    )
    return (
        staff.select(F.col("id").alias("staff_id"), "name")
        .join(per_staff, "staff_id", "left")
        .select(
            "staff_id",
            "name",
            F.coalesce("jobs_count", F.lit(0)).cast("bigint").alias("jobs_count"),
            money_sum_value("revenue").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "staff_id")
    )


def money_sum_value(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(Decimal("0.00"))).cast("decimal(20,2)")


def department_revenue(jobs: DataFrame, invoices: DataFrame) -> DataFrame:
    """All-time paid revenue and count of jobs with a paid invoice, per job department."""
    return (
        jobs.filter(F.col("department").isNotNull())
        .select(F.col("id").alias("job_id"), "department")
        .join(paid_revenue_by_job(invoices), "job_id")
        .groupBy("department")
        .agg(F.sum("paid_revenue").cast("decimal(20,2)").alias("revenue"), F.count("job_id").alias("jobs"))
        .orderBy(F.col("revenue").desc(), "department")
    )


def _low(inventory: DataFrame) -> DataFrame:
    return inventory.filter(F.col("qty") <= F.col("reorder_qty"))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Item count, exact stock value at cost and the number of low-stock items."""
    return inventory.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.coalesce(F.sum(line_value("qty", "cost_price")), F.lit(Decimal(0))).cast("decimal(31,5)").alias("total_value"),
        F.count_if(F.col("qty") <= F.col("reorder_qty")).alias("low_stock_count"),
    )


def low_stock(inventory: DataFrame) -> DataFrame:
    """Items at or below their reorder level (0 <= 0 included), in binary name order."""
    return _low(inventory).select("id", "name", "part_no", "qty", "reorder_qty", "unit").orderBy("name", "id")


def reorder_list(inventory: DataFrame) -> DataFrame:
    """Low-stock items with a positive reorder level, with cost price, in name order."""
    return (
        _low(inventory)
        .filter(F.col("reorder_qty") > 0)
        .select("id", "name", "part_no", "qty", "reorder_qty", "cost_price")
        .orderBy("name", "id")
    )


def _turnaround(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("completed_at").isNotNull() & F.col("date_in").isNotNull()).withColumn(
        "days", F.datediff("completed_at", "date_in")
    )


def _mean_days() -> list[Column]:
    """Exact mean of ``days`` to eight decimals, its half-even rounding to cents, and the count."""
    mean8 = (F.sum("days").cast("decimal(30,0)") / F.count("days").cast("decimal(20,0)")).cast("decimal(30,8)")
    return [mean8.alias("mean_days"), F.count("days").alias("job_count")]


def turnaround_by_department(jobs: DataFrame) -> DataFrame:
    """Mean days from check-in to completion per stored department, lowest first."""
    return (
        _turnaround(jobs)
        .filter(F.col("department").isNotNull())
        .groupBy("department")
        .agg(*_mean_days())
        .orderBy("mean_days", "department")
        .select("department", F.bround("mean_days", 2).cast("decimal(10,2)").alias("avg_days"), "job_count")
    )


def turnaround_by_technician(jobs: DataFrame, staff: DataFrame) -> DataFrame:
    """Mean days from check-in to completion per assigned staff id, lowest first."""
    per_staff = _turnaround(jobs).filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.sum("days").alias("days_sum"), F.count("days").alias("job_count")
    )
    mean8 = (F.col("days_sum").cast("decimal(30,0)") / F.col("job_count").cast("decimal(20,0)")).cast("decimal(30,8)")
    return (
        per_staff.join(staff.select(F.col("id").alias("staff_id"), F.col("name").alias("technician")), "staff_id")
        .withColumn("mean_days", mean8)
        .orderBy("mean_days", "staff_id")
        .select(
            "staff_id",
            "technician",
            F.bround("mean_days", 2).cast("decimal(10,2)").alias("avg_days"),
            "job_count",
        )
    )


# DuckDB statements that state what the reports above return, over views named like the
# tables. Placeholders: {year}, {month}, {first}, {last} (dates) and {since} (as_of less
# twelve months). Used by the tests as an independent check.

VAT_RETURN_SQL = """
WITH s AS (
  SELECT CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(20,2)) AS invoice_total
  FROM invoices WHERE date_issued BETWEEN DATE '{first}' AND DATE '{last}'),
e AS (
  SELECT CAST(COALESCE(SUM(amount) FILTER (WHERE category IS NULL OR category NOT IN ('Salaries', 'Rent')), 0) AS DECIMAL(20,2)) AS vat_eligible_expenses,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_expenses
  FROM expenses WHERE date BETWEEN DATE '{first}' AND DATE '{last}')
SELECT '{period}' AS period, invoice_total,
       CAST(invoice_total * 0.05 AS DECIMAL(24,4)) AS output_vat,
       vat_eligible_expenses,
       CAST(vat_eligible_expenses * 0.05 AS DECIMAL(24,4)) AS input_vat,
       CAST(invoice_total * 0.05 - vat_eligible_expenses * 0.05 AS DECIMAL(25,4)) AS net_vat,
       total_expenses
FROM s CROSS JOIN e
"""

VAT_INVOICE_REGISTER_SQL = """
SELECT id, inv_num, subtotal, date_issued FROM invoices
WHERE date_issued BETWEEN DATE '{first}' AND DATE '{last}'
"""

EXPENSE_BREAKDOWN_SQL = """
SELECT CASE WHEN category IS NULL OR category = '' THEN 'Uncategorized' ELSE category END AS category,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
FROM expenses WHERE date BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY 1
"""

MONTHLY_PNL_SQL = """
WITH r AS (SELECT strftime(date_issued, '%Y-%m') AS month, SUM(subtotal) AS revenue FROM invoices
           WHERE paid AND date_issued > DATE '{since}' GROUP BY 1),
     x AS (SELECT strftime(date, '%Y-%m') AS month, SUM(amount) AS expenses FROM expenses
           WHERE date > DATE '{since}' GROUP BY 1)
SELECT COALESCE(r.month, x.month) AS month,
       CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(expenses, 0) AS DECIMAL(20,2)) AS expenses,
       CAST(COALESCE(revenue, 0) - COALESCE(expenses, 0) AS DECIMAL(21,2)) AS profit
FROM r FULL OUTER JOIN x ON r.month = x.month
ORDER BY month
"""

STAFF_PRODUCTIVITY_SQL = """
WITH paid AS (SELECT job_id, SUM(subtotal) AS revenue FROM invoices WHERE paid GROUP BY job_id),
per_staff AS (SELECT j.staff_id, COUNT(*) AS jobs_count, SUM(p.revenue) AS revenue
              FROM jobs j LEFT JOIN paid p ON p.job_id = j.id
              WHERE j.staff_id IS NOT NULL GROUP BY j.staff_id)
SELECT s.id AS staff_id, s.name, CAST(COALESCE(ps.jobs_count, 0) AS BIGINT) AS jobs_count,
       CAST(COALESCE(ps.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM staff s LEFT JOIN per_staff ps ON ps.staff_id = s.id
ORDER BY revenue DESC, staff_id
"""

DEPARTMENT_REVENUE_SQL = """
WITH paid AS (SELECT job_id, SUM(subtotal) AS revenue FROM invoices WHERE paid GROUP BY job_id)
SELECT j.department, CAST(SUM(p.revenue) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS jobs
FROM jobs j JOIN paid p ON p.job_id = j.id
WHERE j.department IS NOT NULL
GROUP BY j.department
ORDER BY revenue DESC, department
"""

INVENTORY_SUMMARY_SQL = """
SELECT COUNT(*) AS total_items,
       CAST(COALESCE(SUM(qty * cost_price), 0) AS DECIMAL(31,5)) AS total_value,
       COUNT(*) FILTER (WHERE qty <= reorder_qty) AS low_stock_count
FROM inventory
"""

LOW_STOCK_SQL = """
SELECT id, name, part_no, qty, reorder_qty, unit FROM inventory
WHERE qty <= reorder_qty ORDER BY name COLLATE C, id
"""

REORDER_LIST_SQL = """
SELECT id, name, part_no, qty, reorder_qty, cost_price FROM inventory
WHERE qty <= reorder_qty AND reorder_qty > 0 ORDER BY name COLLATE C, id
"""

# The exact mean rounded half away from zero to eight decimals, then half to even to cents.
_MEAN_DAYS = """
  round_even(CAST(sign(s) * ((abs(s) * 200000000 + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8)), 2)
"""

TURNAROUND_BY_DEPARTMENT_SQL = """
WITH g AS (SELECT department, CAST(SUM(completed_at - date_in) AS HUGEINT) AS s, COUNT(*) AS n
           FROM jobs WHERE completed_at IS NOT NULL AND date_in IS NOT NULL AND department IS NOT NULL
           GROUP BY department)
SELECT department, CAST(""" + _MEAN_DAYS + """ AS DECIMAL(10,2)) AS avg_days, n AS job_count FROM g
"""

TURNAROUND_BY_TECHNICIAN_SQL = """
WITH g AS (SELECT staff_id, CAST(SUM(completed_at - date_in) AS HUGEINT) AS s, COUNT(*) AS n
           FROM jobs WHERE completed_at IS NOT NULL AND date_in IS NOT NULL AND staff_id IS NOT NULL
           GROUP BY staff_id)
SELECT g.staff_id, st.name AS technician, CAST(""" + _MEAN_DAYS + """ AS DECIMAL(10,2)) AS avg_days, n AS job_count
FROM g JOIN staff st ON st.id = g.staff_id
"""

PROFITABILITY_REPORT_SQL = (
    "SELECT 'month' AS section, month AS label, revenue, expenses, profit, CAST(NULL AS BIGINT) AS jobs FROM ("
    + MONTHLY_PNL_SQL
    + ") UNION ALL SELECT 'staff', staff_id, revenue, CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(21,2)), jobs_count FROM ("
    + STAFF_PRODUCTIVITY_SQL
    + ") UNION ALL SELECT 'department', department, revenue, CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(21,2)), jobs FROM ("
    + DEPARTMENT_REVENUE_SQL
    + ")"
)

INVENTORY_REPORT_SQL = """
SELECT COUNT(*) AS total_items,
       CAST(COALESCE(SUM(qty * cost_price), 0) AS DECIMAL(31,5)) AS total_value,
       COUNT(*) FILTER (WHERE qty <= reorder_qty) AS low_stock_count,
       COUNT(*) FILTER (WHERE qty <= reorder_qty AND reorder_qty > 0) AS reorder_count
FROM inventory
"""

JOB_DURATION_REPORT_SQL = (
    "SELECT 'department' AS section, department AS label, CAST(NULL AS VARCHAR) AS name, avg_days, job_count FROM ("
    + TURNAROUND_BY_DEPARTMENT_SQL
    + ") UNION ALL SELECT 'technician', staff_id, technician, avg_days, job_count FROM ("
    + TURNAROUND_BY_TECHNICIAN_SQL
    + ")"
)
