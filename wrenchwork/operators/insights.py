"""Operational analytics over the stored tables: revenue by day, collections, vehicle history,
purchasing, part usage, consistency checks, rankings and approximate summaries.

All of them are grouped aggregates with map-side partial aggregation; a skewed key (a fleet
account, a popular part) is combined on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchwork.functions.dates import as_date, month_of
from wrenchwork.functions.money import items_value, money_sum
from wrenchwork.functions.text import blank
from wrenchwork.operators.pricing import JOB_TOTALS_SQL, job_totals
from wrenchwork.schemas import OPEN_STATUSES


def daily_revenue(invoices: DataFrame) -> DataFrame:
    """Per issue day: all invoices, paid ones, and paid revenue."""
    return invoices.groupBy(F.col("date_issued").alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("paid")).alias("paid_invoices"),
        money_sum(F.when(F.col("paid"), F.col("subtotal"))).alias("revenue"),
    )


def receivables_by_customer(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Unpaid amount, count and oldest issue date per invoice customer, with the customer's name."""
    per_customer = (
        invoices.filter(~F.col("paid"))
        .groupBy("customer_id")
        .agg(
            F.sum("subtotal").cast("decimal(20,2)").alias("unpaid_amount"),
            F.count(F.lit(1)).alias("unpaid_count"),
            F.min("date_issued").alias("oldest_issued"),
        )
    )
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "unpaid_amount", "unpaid_count", "oldest_issued"
    )


def vehicle_service_history(jobs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per vehicle seen on jobs: visits, first and last check-in, last mileage and invoiced total.

    Invoices attach through their job, not their own vehicle id.
    """
    invoiced = invoices.groupBy("job_id").agg(F.sum("subtotal").alias("invoiced"))
    latest_with_mileage = F.when(F.col("mileage_in").isNotNull(), F.struct("date_in", "created_at", "id"))
    return (
        jobs.join(invoiced.withColumnRenamed("job_id", "id"), "id", "left")
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.min("date_in").alias("first_visit"),
            F.max("date_in").alias("last_visit"),
            F.max_by("mileage_in", latest_with_mileage).alias("last_mileage"),
            money_sum("invoiced").alias("invoiced"),
        )
    )


def supplier_spend_by_month(purchase_bills: DataFrame) -> DataFrame:
    """Bills, unpaid bills and exact purchase value per supplier and bill month."""
    return purchase_bills.groupBy("supplier_id", month_of("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(~F.col("paid")).alias("unpaid_bills"),
        F.sum(items_value("items")).cast("decimal(31,5)").alias("amount"),
    )


def part_usage_by_month(jobs: DataFrame, job_parts: DataFrame) -> DataFrame:
    """Lines, quantity and exact value of fitted parts per lower-cased part number and job month."""
    return (
        job_parts.filter(~blank(F.col("part_no")))
        .join(jobs.select(F.col("id").alias("job_id"), "date_in"), "job_id")
        .groupBy(F.lower("part_no").alias("part_no_key"), month_of("date_in").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").cast("decimal(20,3)").alias("qty"),
            F.sum(F.col("qty") * F.col("rate")).cast("decimal(31,5)").alias("value"),
        )
    )


def invoice_reprice_drift(
    invoices: DataFrame, jobs: DataFrame, job_services: DataFrame, job_parts: DataFrame
) -> DataFrame:
    """Invoices whose frozen subtotal differs from their job's current price."""
    current = job_totals(jobs, job_services, job_parts).select(
        F.col("id").alias("job_id"), F.col("subtotal").alias("current_subtotal")
    )
    return (
        invoices.select("id", "job_id", F.col("subtotal").alias("stored_subtotal"))
        .join(current, "job_id")
        .filter(F.col("current_subtotal") != F.col("stored_subtotal"))
        .select(
            "id", "job_id", "stored_subtotal", "current_subtotal",
            (F.col("current_subtotal") - F.col("stored_subtotal")).cast("decimal(11,2)").alias("difference"),
        )
    )


def top_customers_by_revenue(invoices: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest paid revenue, ranked 1..k (ties by customer id).

    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of k rows per partition,
    so nothing is sorted globally. Customers are cut down to the k winners by a broadcast join
    before the names are attached, so they are never shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = (
        invoices.filter(F.col("paid"))
        .groupBy("customer_id")
        .agg(F.sum("subtotal").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), "customer_id")
        .limit(k)
    )
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), "customer_id")).cast("int")
    )
    winners = names.join(F.broadcast(ranked.select("customer_id")), "customer_id")
    return ranked.join(winners, "customer_id", "left").select("rank", "customer_id", "customer_name", "revenue")


def invoice_job_mismatch(invoices: DataFrame, jobs: DataFrame) -> DataFrame:
    """Invoices whose job is missing or whose customer or vehicle differs from the job's."""
    job = jobs.select(
        F.col("id").alias("job_id"), F.col("customer_id").alias("j_customer"), F.col("vehicle_id").alias("j_vehicle"),
        F.lit(True).alias("_found"),
    )
    missing = F.col("_found").isNull()
    cust = F.when(~missing, ~F.col("customer_id").eqNullSafe(F.col("j_customer")))
    veh = F.when(~missing, ~F.col("vehicle_id").eqNullSafe(F.col("j_vehicle")))
    return (
        invoices.select("id", "job_id", "customer_id", "vehicle_id")
        .join(job, "job_id", "left")
        .select("id", "job_id", cust.alias("customer_differs"), veh.alias("vehicle_differs"), missing.alias("job_missing"))
        .filter(F.col("job_missing") | F.col("customer_differs") | F.col("vehicle_differs"))
    )


def cash_outflow_forecast(
    fixed_costs: DataFrame, as_of: dt.date | str, horizon_days: int = 90
) -> DataFrame:
    """Every due date of active recurring costs up to ``as_of`` + horizon, stepping by frequency.

    Month steps clamp to the month end at each step (01-31, 02-28, 03-28), so the schedule is
    a fold of ``add_months`` over the previous date, built inside the row.
    """
    day = as_date(as_of)
    bound = F.lit(day + dt.timedelta(days=horizon_days))
    due = F.col("next_due_date")
    months = (
        F.when(F.col("frequency") == "monthly", 1)
        .when(F.col("frequency") == "quarterly", 3)
        .when(F.col("frequency") == "yearly", 12)
    )
    # enough month steps to pass the bound; each step moves at least `months` minus a clamp
    steps = F.greatest(F.ceil(F.months_between(bound, due) / months).cast("int") + 1, F.lit(0))
    monthly_dates = F.aggregate(
        F.sequence(F.lit(1), F.greatest(steps, F.lit(1))),
        F.array(due),
        lambda acc, _: F.array_append(acc, F.add_months(F.element_at(acc, -1), months)),
    )
    weekly_dates = F.sequence(due, F.greatest(bound, due), F.expr("INTERVAL 7 DAYS"))
    schedule = (
        F.when(F.col("frequency") == "weekly", weekly_dates)
        .when(months.isNotNull(), monthly_dates)
        .otherwise(F.array(due))
    )
    return (
        fixed_costs.filter(F.col("active") & due.isNotNull() & (due <= bound))
        .select(F.col("id").alias("fixed_cost_id"), "amount", F.explode(schedule).alias("due_date"))
        .filter(F.col("due_date") <= bound)
        .select("fixed_cost_id", "due_date", "amount", (F.col("due_date") < F.lit(day)).alias("overdue"))
    )


def approx_distinct_customers_by_month(invoices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Invoices and a HyperLogLog++ estimate of distinct customers per issue month."""
    return invoices.groupBy(month_of("date_issued").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("customers_estimate"),
    )


def approx_turnaround_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department: completed job count and approximate median and 90th percentile of days."""
    days = F.datediff("completed_at", "date_in")
    return (
        jobs.filter(F.col("completed_at").isNotNull() & F.col("department").isNotNull() & F.col("date_in").isNotNull())
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"),
        )
        .select("department", "job_count", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"))
    )


def approx_invoice_value_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per issue month: invoice count and approximate median and 90th percentile of subtotals."""
    return (
        invoices.groupBy(month_of("date_issued").alias("month"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.percentile_approx("subtotal", [0.5, 0.9], accuracy).alias("q"))
        .select(
            "month", "invoices",
            F.col("q")[0].cast("decimal(10,2)").alias("p50_subtotal"),
            F.col("q")[1].cast("decimal(10,2)").alias("p90_subtotal"),
        )
    )


DAILY_REVENUE_SQL = """
SELECT date_issued AS day, COUNT(*) AS invoices, COUNT(*) FILTER (WHERE paid) AS paid_invoices,
       CAST(COALESCE(SUM(subtotal) FILTER (WHERE paid), 0) AS DECIMAL(20,2)) AS revenue
FROM invoices GROUP BY date_issued
"""

RECEIVABLES_BY_CUSTOMER_SQL = """
WITH u AS (SELECT customer_id, CAST(SUM(subtotal) AS DECIMAL(20,2)) AS unpaid_amount, COUNT(*) AS unpaid_count,
                  min(date_issued) AS oldest_issued FROM invoices WHERE NOT paid GROUP BY customer_id)
SELECT u.customer_id, c.name AS customer_name, unpaid_amount, unpaid_count, oldest_issued
FROM u LEFT JOIN customers c ON c.id = u.customer_id
"""

VEHICLE_SERVICE_HISTORY_SQL = """
WITH inv AS (SELECT job_id, SUM(subtotal) AS invoiced FROM invoices GROUP BY job_id)
SELECT j.vehicle_id, COUNT(*) AS jobs, min(j.date_in) AS first_visit, max(j.date_in) AS last_visit,
       arg_max(j.mileage_in, (j.date_in, j.created_at, j.id)) FILTER (WHERE j.mileage_in IS NOT NULL) AS last_mileage,
       CAST(COALESCE(SUM(inv.invoiced), 0) AS DECIMAL(20,2)) AS invoiced
FROM jobs j LEFT JOIN inv ON inv.job_id = j.id
GROUP BY j.vehicle_id
"""

SUPPLIER_SPEND_BY_MONTH_SQL = """
WITH t AS (SELECT b.id, SUM(it.qty * it.cost_price) AS amount FROM (SELECT id, unnest(items) AS it FROM purchase_bills) b GROUP BY b.id)
SELECT b.supplier_id, strftime(b.bill_date, '%Y-%m') AS month, COUNT(*) AS bills, COUNT(*) FILTER (WHERE NOT b.paid) AS unpaid_bills,
       CAST(SUM(COALESCE(t.amount, 0)) AS DECIMAL(31,5)) AS amount
FROM purchase_bills b LEFT JOIN t ON t.id = b.id
GROUP BY 1, 2
"""

PART_USAGE_BY_MONTH_SQL = """
SELECT lower(p.part_no) AS part_no_key, strftime(j.date_in, '%Y-%m') AS month, COUNT(*) AS lines,
       CAST(SUM(p.qty) AS DECIMAL(20,3)) AS qty, CAST(SUM(p.qty * p.rate) AS DECIMAL(31,5)) AS value
FROM job_parts p JOIN jobs j ON j.id = p.job_id
WHERE p.part_no IS NOT NULL AND p.part_no <> ''
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH r AS (SELECT customer_id, CAST(SUM(subtotal) AS DECIMAL(20,2)) AS revenue FROM invoices WHERE paid GROUP BY customer_id),
k AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue FROM r)
SELECT k.rank, k.customer_id, c.name AS customer_name, k.revenue
FROM k LEFT JOIN customers c ON c.id = k.customer_id WHERE k.rank <= {top_k}
"""

INVOICE_JOB_MISMATCH_SQL = """
SELECT i.id, i.job_id,
       CASE WHEN j.id IS NULL THEN NULL ELSE i.customer_id IS DISTINCT FROM j.customer_id END AS customer_differs,
       CASE WHEN j.id IS NULL THEN NULL ELSE i.vehicle_id IS DISTINCT FROM j.vehicle_id END AS vehicle_differs,
       j.id IS NULL AS job_missing
FROM invoices i LEFT JOIN jobs j ON j.id = i.job_id
WHERE j.id IS NULL OR i.customer_id IS DISTINCT FROM j.customer_id OR i.vehicle_id IS DISTINCT FROM j.vehicle_id
"""

DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
SELECT strftime(date_issued, '%Y-%m') AS month, COUNT(*) AS invoices, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM invoices GROUP BY 1
"""


def aged_receivables(invoices: DataFrame, customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Unpaid invoice amounts per customer by age on ``as_of``: up to 30 days (future issue dates
    included), 31-60, 61-90 and over 90 days, with the total and count, for collections."""
    day = as_date(as_of)
    age = F.datediff(F.lit(day), F.col("date_issued"))

    def bucket(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("subtotal"))), F.lit(0)).cast("decimal(20,2)")

    per_customer = invoices.filter(~F.col("paid")).groupBy("customer_id").agg(
        bucket(age <= 30).alias("current_0_30"),
        bucket(age.between(31, 60)).alias("days_31_60"),
        bucket(age.between(61, 90)).alias("days_61_90"),
        bucket(age > 90).alias("over_90"),
        F.sum("subtotal").cast("decimal(20,2)").alias("total"),
        F.count(F.lit(1)).alias("invoices"),
    )
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "current_0_30", "days_31_60", "days_61_90", "over_90", "total", "invoices"
    )


def stock_value_by_category(inventory: DataFrame) -> DataFrame:
    """Items, quantity, exact value at cost and low-stock count per stock category (blank as Uncategorized)."""
    category = F.when(blank(F.col("category")), F.lit("Uncategorized")).otherwise(F.col("category"))
    return inventory.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("qty").cast("decimal(20,3)").alias("qty"),
        F.sum(F.col("qty") * F.col("cost_price")).cast("decimal(31,5)").alias("value"),
        F.count_if(F.col("qty") <= F.col("reorder_qty")).alias("low_stock"),
    )


AGED_RECEIVABLES_SQL = """
WITH u AS (SELECT customer_id, subtotal, DATE '{as_of}' - date_issued AS age FROM invoices WHERE NOT paid),
g AS (SELECT customer_id,
        CAST(COALESCE(SUM(subtotal) FILTER (WHERE age <= 30), 0) AS DECIMAL(20,2)) AS current_0_30,
        CAST(COALESCE(SUM(subtotal) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS days_31_60,
        CAST(COALESCE(SUM(subtotal) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS days_61_90,
        CAST(COALESCE(SUM(subtotal) FILTER (WHERE age > 90), 0) AS DECIMAL(20,2)) AS over_90,
        CAST(SUM(subtotal) AS DECIMAL(20,2)) AS total, COUNT(*) AS invoices
      FROM u GROUP BY customer_id)
SELECT g.customer_id, c.name AS customer_name, current_0_30, days_31_60, days_61_90, over_90, total, invoices
FROM g LEFT JOIN customers c ON c.id = g.customer_id
"""

STOCK_VALUE_BY_CATEGORY_SQL = """
SELECT CASE WHEN category IS NULL OR category = '' THEN 'Uncategorized' ELSE category END AS category,
       COUNT(*) AS items, CAST(SUM(qty) AS DECIMAL(20,3)) AS qty, CAST(SUM(qty * cost_price) AS DECIMAL(31,5)) AS value,
       COUNT(*) FILTER (WHERE qty <= reorder_qty) AS low_stock
FROM inventory GROUP BY 1
"""


INVOICE_REPRICE_DRIFT_SQL = (
    "WITH t AS ("
    + JOB_TOTALS_SQL
    + ") SELECT i.id, i.job_id, i.subtotal AS stored_subtotal, t.subtotal AS current_subtotal,"
    " CAST(t.subtotal - i.subtotal AS DECIMAL(11,2)) AS difference"
    " FROM invoices i JOIN t ON t.id = i.job_id WHERE t.subtotal <> i.subtotal"
)


def technician_workload(jobs: DataFrame, staff: DataFrame) -> DataFrame:
    """Open jobs per assigned staff member and status, with the oldest check-in, to balance the floor.

    Only the five open statuses count; jobs without a known technician are grouped under a null
    staff id so unassigned work stays visible.
    """
    names = staff.groupBy(F.col("id").alias("staff_id")).agg(F.min("name").alias("technician"))
    open_jobs = jobs.filter(F.col("status").isin(*OPEN_STATUSES)).join(names, "staff_id", "left").withColumn(
        "staff_id", F.when(F.col("technician").isNotNull(), F.col("staff_id"))
    )
    return open_jobs.groupBy("staff_id", "technician", "status").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.min("date_in").alias("oldest_date_in"),
        F.count_if(F.col("priority") == "urgent").alias("urgent"),
    )


TECHNICIAN_WORKLOAD_SQL = """
WITH s AS (SELECT id, min(name) AS technician FROM staff GROUP BY id),
j AS (SELECT CASE WHEN s.id IS NOT NULL THEN j.staff_id END AS staff_id, s.technician, j.status, j.date_in, j.priority
      FROM jobs j LEFT JOIN s ON s.id = j.staff_id
      WHERE j.status IN ('pending', 'inprogress', 'waitingparts', 'qc', 'ready'))
SELECT staff_id, technician, status, COUNT(*) AS jobs, min(date_in) AS oldest_date_in,
       COUNT(*) FILTER (WHERE priority = 'urgent') AS urgent
FROM j GROUP BY staff_id, technician, status
"""

# Due dates stepped one at a time (DuckDB clamps month steps like add_months); {as_of}, {forecast_end}.
CASH_OUTFLOW_FORECAST_SQL = """
WITH RECURSIVE s(fixed_cost_id, frequency, amount, due_date) AS (
  SELECT id, frequency, amount, next_due_date FROM fixed_costs
  WHERE active AND next_due_date IS NOT NULL AND next_due_date <= DATE '{forecast_end}'
  UNION ALL
  SELECT fixed_cost_id, frequency, amount,
         CAST(CASE frequency WHEN 'weekly' THEN due_date + INTERVAL 7 DAY WHEN 'monthly' THEN due_date + INTERVAL 1 MONTH
                             WHEN 'quarterly' THEN due_date + INTERVAL 3 MONTH WHEN 'yearly' THEN due_date + INTERVAL 12 MONTH END AS DATE)
  FROM s WHERE frequency IN ('weekly', 'monthly', 'quarterly', 'yearly')
    AND CAST(CASE frequency WHEN 'weekly' THEN due_date + INTERVAL 7 DAY WHEN 'monthly' THEN due_date + INTERVAL 1 MONTH
                            WHEN 'quarterly' THEN due_date + INTERVAL 3 MONTH WHEN 'yearly' THEN due_date + INTERVAL 12 MONTH END AS DATE)
        <= DATE '{forecast_end}')
SELECT fixed_cost_id, due_date, amount, due_date < DATE '{as_of}' AS overdue FROM s
"""
