"""The workshop dashboard: revenue, profit, job counts, payables, due costs, trend and alerts.

Each figure is one conditional aggregate over one table (a single scan instead of one query
per number). The scalar frames are single rows, so combining them with ``crossJoin`` is
bounded. Bill totals are computed inside each row from its item array.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.dates import as_date, month_of, month_start
from wrenchwork.functions.money import items_value, money_sum
from wrenchwork.functions.text import blank
from wrenchwork.schemas import OPEN_STATUSES, TERMINAL_STATUSES

# Days ahead that due bills and recurring costs are shown.
DEFAULT_HORIZON_DAYS = 30
# The revenue trend steps back this many days, this many times (plus the current day).
TREND_STEP_DAYS = 30
TREND_STEPS = 5


def revenue_kpis(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Paid revenue (subtotals by date_issued) for all time, for ``as_of`` and month to date."""
    day = as_date(as_of)
    issued = F.col("date_issued")
    return invoices.filter(F.col("paid")).agg(
        money_sum("subtotal").alias("total_revenue"),
        money_sum(F.when(issued == F.lit(day), F.col("subtotal"))).alias("revenue_today"),
        money_sum(F.when(issued.between(F.lit(month_start(day)), F.lit(day)), F.col("subtotal"))).alias(
            "revenue_this_month"
        ),
    )


def net_profit(invoices: DataFrame, expenses: DataFrame) -> DataFrame:
    """All-time paid revenue less every expense row (refunds and repeats included)."""
    revenue = invoices.filter(F.col("paid")).agg(money_sum("subtotal").alias("total_revenue"))
    spent = expenses.agg(money_sum("amount").alias("total_expenses"))
    return revenue.crossJoin(spent).withColumn(
        "net_profit", (F.col("total_revenue") - F.col("total_expenses")).cast("decimal(21,2)")
    )


def job_counts(jobs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open, urgent, ready, waiting-for-parts and completed job counts in one scan."""
    day = as_date(as_of)
    status = F.col("status")
    is_open = status.isin(*OPEN_STATUSES)
    terminal = status.isin(*TERMINAL_STATUSES)
    return jobs.agg(
        F.count_if(is_open).alias("open_jobs"),
        F.count_if(is_open & (F.col("priority") == "urgent")).alias("urgent_jobs"),
        F.count_if(status == "ready").alias("ready_jobs"),
        F.count_if(status == "waitingparts").alias("waiting_parts_jobs"),
        F.count_if(terminal & F.col("completed_at").between(F.lit(month_start(day)), F.lit(day))).alias(
            "completed_this_month"
        ),
        F.count_if(terminal).alias("total_completed"),
    )


def overdue_jobs(jobs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Unfinished jobs whose promised date out is before ``as_of``."""
    return jobs.filter(
        ~F.col("status").isin(*TERMINAL_STATUSES) & (F.col("date_out") < F.lit(as_date(as_of)))
    ).select("id", "status", "date_out", "customer_id", "vehicle_id")


def receivables(invoices: DataFrame) -> DataFrame:
    """Sum of subtotals and count of unpaid invoices."""
    return invoices.filter(~F.col("paid")).agg(
        money_sum("subtotal").alias("unpaid_invoices_amount"),
        F.count(F.lit(1)).alias("unpaid_invoices_count"),
    )


def overdue_payables(purchase_bills: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Exact value of the items of unpaid bills due before ``as_of``, and how many such bills have items."""
    overdue = purchase_bills.filter(~F.col("paid") & (F.col("due_date") < F.lit(as_date(as_of))))
    return overdue.agg(
        F.coalesce(F.sum(items_value("items")), F.lit(Decimal(0))).cast("decimal(31,5)").alias("supplier_due_amount"),
        F.count_distinct(F.when(F.size("items") > 0, F.col("id"))).alias("supplier_overdue_count"),
    )


def fixed_costs_due(fixed_costs: DataFrame, as_of: dt.date | str, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Active costs due by ``as_of`` + horizon (overdue included) and how many are overdue."""
    day = as_date(as_of)
    due = F.col("next_due_date")
    return fixed_costs.filter(
        F.col("active") & due.isNotNull() & (due <= F.lit(day + dt.timedelta(days=horizon_days)))
    ).agg(
        money_sum("amount").alias("fc_due_amount"),
        F.count_if(due < F.lit(day)).alias("fc_overdue_count"),
    )


def payment_alerts(
    purchase_bills: DataFrame,
    fixed_costs: DataFrame,
    as_of: dt.date | str,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Unpaid bills and active recurring costs due within the horizon, with days until due."""
    day = as_date(as_of)
    bound = F.lit(day + dt.timedelta(days=horizon_days))
    bill_name = F.concat(
        F.lit("Bill "), F.when(blank(F.col("bill_no")), F.substring("id", 1, 8)).otherwise(F.col("bill_no"))
    )
    bills = purchase_bills.filter(
        ~F.col("paid") & F.col("due_date").isNotNull() & (F.col("due_date") <= bound)
    ).select(
        F.lit("bill").alias("type"),
        "id",
        bill_name.alias("name"),
        items_value("items").alias("amount"),
        F.col("due_date"),
    )
    costs = fixed_costs.filter(
        F.col("active") & F.col("next_due_date").isNotNull() & (F.col("next_due_date") <= bound)
    ).select(
        F.lit("fixed_cost").alias("type"),
        "id",
        "name",
        F.col("amount").cast("decimal(31,5)").alias("amount"),
        F.col("next_due_date").alias("due_date"),
    )
    return bills.unionByName(costs).select(
        "type",
        "id",
        "name",
        "amount",
        "due_date",
        (F.col("due_date") < F.lit(day)).alias("overdue"),
        F.datediff("due_date", F.lit(day)).alias("days_until_due"),
    )


def trend_months(as_of: dt.date | str) -> list[str]:
    """Distinct months containing ``as_of`` − 30·i days, i = 0..5, oldest first.

    Stepping by 30 days can skip a month: on 2001-03-31 the months are 2000-11, 2000-12,
    2001-01 and 2001-03.
    """
    day = as_date(as_of)
    points = [day - dt.timedelta(days=TREND_STEP_DAYS * i) for i in range(TREND_STEPS + 1)]
    return sorted({p.strftime("%Y-%m") for p in points})


def monthly_trend(invoices: DataFrame, expenses: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Whole-month paid revenue and expenses for the trend months, zero-filled."""
    months = trend_months(as_of)
    first = dt.date.fromisoformat(months[0] + "-01")
    last_month = dt.date.fromisoformat(months[-1] + "-01")
    after_last = dt.date(last_month.year + (last_month.month == 12), last_month.month % 12 + 1, 1)

    def monthly(df: DataFrame, date_col: str, value: str, name: str) -> DataFrame:
        d = F.col(date_col)
        return (
            df.filter((d >= F.lit(first)) & (d < F.lit(after_last)))
            .withColumn("month", month_of(date_col))
            .filter(F.col("month").isin(*months))
            .groupBy("month")
            .agg(F.sum(value).alias(name))
        )

    spark = invoices.sparkSession
    frame = spark.createDataFrame([(m,) for m in months], "month string")
    zero = F.lit(Decimal("0.00"))
    return (
        frame.join(monthly(invoices.filter(F.col("paid")), "date_issued", "subtotal", "revenue"), "month", "left")
        .join(monthly(expenses, "date", "amount", "expenses"), "month", "left")
        .select(
            "month",
            F.coalesce("revenue", zero).cast("decimal(20,2)").alias("revenue"),
            F.coalesce("expenses", zero).cast("decimal(20,2)").alias("expenses"),
        )
        .orderBy("month")
    )


def department_revenue_mtd(jobs: DataFrame, invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Month-to-date paid revenue by the job's stored department (null dropped)."""
    day = as_date(as_of)
    per_job = (
        invoices.filter(F.col("paid") & F.col("date_issued").between(F.lit(month_start(day)), F.lit(day)))
        .groupBy("job_id")
        .agg(F.sum("subtotal").alias("revenue"))
    )
    return (
        jobs.filter(F.col("department").isNotNull())
        .select(F.col("id").alias("job_id"), "department")
        .join(per_job, "job_id")
        .groupBy("department")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def dashboard(
    invoices: DataFrame,
    expenses: DataFrame,
    jobs: DataFrame,
    purchase_bills: DataFrame,
    fixed_costs: DataFrame,
    as_of: dt.date | str,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """The whole dashboard as one row of scalars, id lists and month/department maps.

    The two id lists grow with the data; for large histories read ``overdue_jobs`` and
    ``payment_alerts`` as rows instead, which this row is built from.
    """
    day = as_date(as_of)
    overdue_ids = overdue_jobs(jobs, day).agg(F.sort_array(F.collect_list("id")).alias("overdue_job_ids"))
    alerts = payment_alerts(purchase_bills, fixed_costs, day, horizon_days).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("due_date", "type", "id"))),
            lambda a: F.concat(a["type"], F.lit(":"), a["id"]),
        ).alias("alert_ids")
    )
    trend = monthly_trend(invoices, expenses, day).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("revenue_by_month"),
        F.map_from_entries(F.collect_list(F.struct("month", "expenses"))).alias("expenses_by_month"),
    )
    departments = department_revenue_mtd(jobs, invoices, day).agg(
        F.map_from_entries(F.collect_list(F.struct("department", "revenue"))).alias("department_revenue")
    )
    parts = [
        revenue_kpis(invoices, day),
        net_profit(invoices, expenses).select("total_expenses", "net_profit"),
        job_counts(jobs, day),
        receivables(invoices),
        overdue_payables(purchase_bills, day),
        fixed_costs_due(fixed_costs, day, horizon_days),
        overdue_ids,
        alerts,
        trend,
        departments,
    ]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(part)  # every part is exactly one row
    return row


# DuckDB statements that state what the dashboard figures return, over views named like the
# tables. Placeholders: {as_of}, {month_start}, {horizon_end} (dates) and {trend_months}
# (a list of 'yyyy-MM' literals). Used by the tests as an independent check.

REVENUE_KPIS_SQL = """
SELECT CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(SUM(subtotal) FILTER (WHERE date_issued = DATE '{as_of}'), 0) AS DECIMAL(20,2)) AS revenue_today,
       CAST(COALESCE(SUM(subtotal) FILTER (WHERE date_issued BETWEEN DATE '{month_start}' AND DATE '{as_of}'), 0) AS DECIMAL(20,2)) AS revenue_this_month
FROM invoices WHERE paid
"""

NET_PROFIT_SQL = """
WITH r AS (SELECT CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(20,2)) AS total_revenue FROM invoices WHERE paid),
     e AS (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_expenses FROM expenses)
SELECT total_revenue, total_expenses, CAST(total_revenue - total_expenses AS DECIMAL(21,2)) AS net_profit FROM r CROSS JOIN e
"""

JOB_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE status IN ('pending', 'inprogress', 'waitingparts', 'qc', 'ready')) AS open_jobs,
       COUNT(*) FILTER (WHERE status IN ('pending', 'inprogress', 'waitingparts', 'qc', 'ready') AND priority = 'urgent') AS urgent_jobs,
       COUNT(*) FILTER (WHERE status = 'ready') AS ready_jobs,
       COUNT(*) FILTER (WHERE status = 'waitingparts') AS waiting_parts_jobs,
       COUNT(*) FILTER (WHERE status IN ('completed', 'invoiced', 'delivered') AND completed_at BETWEEN DATE '{month_start}' AND DATE '{as_of}') AS completed_this_month,
       COUNT(*) FILTER (WHERE status IN ('completed', 'invoiced', 'delivered')) AS total_completed
FROM jobs
"""

OVERDUE_JOBS_SQL = """
SELECT id, status, date_out, customer_id, vehicle_id FROM jobs
WHERE status NOT IN ('completed', 'invoiced', 'delivered') AND date_out < DATE '{as_of}'
"""

RECEIVABLES_SQL = """
SELECT CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(20,2)) AS unpaid_invoices_amount, COUNT(*) AS unpaid_invoices_count
FROM invoices WHERE NOT paid
"""

OVERDUE_PAYABLES_SQL = """
WITH lines AS (SELECT b.id, unnest(b.items) AS it FROM purchase_bills b
               WHERE NOT b.paid AND b.due_date < DATE '{as_of}')
SELECT CAST(COALESCE(SUM(it.qty * it.cost_price), 0) AS DECIMAL(31,5)) AS supplier_due_amount,
       COUNT(DISTINCT id) AS supplier_overdue_count
FROM lines
"""

FIXED_COSTS_DUE_SQL = """
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS fc_due_amount,
       COUNT(*) FILTER (WHERE next_due_date < DATE '{as_of}') AS fc_overdue_count
FROM fixed_costs WHERE active AND next_due_date IS NOT NULL AND next_due_date <= DATE '{horizon_end}'
"""

PAYMENT_ALERTS_SQL = """
WITH bill_totals AS (
  SELECT b.id, SUM(it.qty * it.cost_price) AS amount
  FROM (SELECT id, unnest(items) AS it FROM purchase_bills) b GROUP BY b.id),
alerts AS (
  SELECT 'bill' AS type, b.id,
         'Bill ' || CASE WHEN b.bill_no IS NULL OR b.bill_no = '' THEN substr(b.id, 1, 8) ELSE b.bill_no END AS name,
         CAST(COALESCE(t.amount, 0) AS DECIMAL(31,5)) AS amount, b.due_date
  FROM purchase_bills b LEFT JOIN bill_totals t ON t.id = b.id
  WHERE NOT b.paid AND b.due_date IS NOT NULL AND b.due_date <= DATE '{horizon_end}'
  UNION ALL
  SELECT 'fixed_cost', id, name, CAST(amount AS DECIMAL(31,5)), next_due_date FROM fixed_costs
  WHERE active AND next_due_date IS NOT NULL AND next_due_date <= DATE '{horizon_end}')
SELECT type, id, name, amount, due_date, due_date < DATE '{as_of}' AS overdue,
       CAST(due_date - DATE '{as_of}' AS INTEGER) AS days_until_due
FROM alerts
"""

MONTHLY_TREND_SQL = """
WITH m AS (SELECT unnest([{trend_months}]) AS month),
     r AS (SELECT strftime(date_issued, '%Y-%m') AS month, SUM(subtotal) AS revenue FROM invoices WHERE paid GROUP BY 1),
     x AS (SELECT strftime(date, '%Y-%m') AS month, SUM(amount) AS expenses FROM expenses GROUP BY 1)
SELECT m.month, CAST(COALESCE(r.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(x.expenses, 0) AS DECIMAL(20,2)) AS expenses
FROM m LEFT JOIN r ON r.month = m.month LEFT JOIN x ON x.month = m.month
ORDER BY m.month
"""

DEPARTMENT_REVENUE_MTD_SQL = """
SELECT j.department, CAST(SUM(i.subtotal) AS DECIMAL(20,2)) AS revenue
FROM invoices i JOIN jobs j ON j.id = i.job_id
WHERE i.paid AND i.date_issued BETWEEN DATE '{month_start}' AND DATE '{as_of}' AND j.department IS NOT NULL
GROUP BY j.department
"""

# The one-row dashboard from the statements above; empty lists and maps are empty, not null.
DASHBOARD_SQL = (
    "WITH k AS (" + REVENUE_KPIS_SQL + "), np AS (" + NET_PROFIT_SQL + "), jc AS (" + JOB_COUNTS_SQL + "),"
    " rc AS (" + RECEIVABLES_SQL + "), op AS (" + OVERDUE_PAYABLES_SQL + "), fc AS (" + FIXED_COSTS_DUE_SQL + "),"
    " oj AS (SELECT coalesce(list(id ORDER BY id), []) AS overdue_job_ids FROM (" + OVERDUE_JOBS_SQL + ")),"
    " al AS (SELECT coalesce(list(type || ':' || id ORDER BY due_date, type, id), []) AS alert_ids FROM (" + PAYMENT_ALERTS_SQL + ")),"
    " tr AS (SELECT coalesce(map_from_entries(list({{'k': month, 'v': revenue}})), MAP {{}}) AS revenue_by_month,"
    " coalesce(map_from_entries(list({{'k': month, 'v': expenses}})), MAP {{}}) AS expenses_by_month FROM (" + MONTHLY_TREND_SQL + ")),"
    " dr AS (SELECT coalesce(map_from_entries(list({{'k': department, 'v': revenue}})), MAP {{}}) AS department_revenue FROM ("
    + DEPARTMENT_REVENUE_MTD_SQL + "))"
    " SELECT k.total_revenue, k.revenue_today, k.revenue_this_month, np.total_expenses, np.net_profit,"
    " jc.open_jobs, jc.urgent_jobs, jc.ready_jobs, jc.waiting_parts_jobs, jc.completed_this_month, jc.total_completed,"
    " rc.unpaid_invoices_amount, rc.unpaid_invoices_count, op.supplier_due_amount, op.supplier_overdue_count,"
    " fc.fc_due_amount, fc.fc_overdue_count, oj.overdue_job_ids, al.alert_ids, tr.revenue_by_month, tr.expenses_by_month,"
    " dr.department_revenue FROM k, np, jc, rc, op, fc, oj, al, tr, dr"
)
