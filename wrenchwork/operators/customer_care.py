"""Reminders for the next visit, and erasing the data of customers who no longer come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.frames import with_values
from wrenchwork.schemas import TERMINAL_STATUSES

ERASED_NAME = "Erased"
#: What is set to null in the rows of an erased customer, beside the customer's name.
PERSONAL = {
    "customers": ("phone", "email", "address", "notes", "trn"),
    "vehicles": ("plate", "vin"),
    "jobs": ("notes", "diagnosis"),
}


def _unfinished() -> Column:
    return ~F.coalesce(F.col("status").isin(*TERMINAL_STATUSES), F.lit(False))


def service_reminders(vehicles: DataFrame, customers: DataFrame, jobs: DataFrame, as_of, horizon_days: int = 30) -> DataFrame:
    """Vehicles whose next visit is due within ``horizon_days``, or overdue, with the owner's contact details.

    The next visit is expected after the mean number of days between the vehicle's visits so far. Vehicles
    with fewer than two visits or with an unfinished job are left out.
    """
    day = F.lit(as_of).cast("date")
    seen = F.when(F.col("date_in") <= day, F.col("date_in"))
    rhythm = (
        jobs.groupBy(F.col("vehicle_id").alias("id"))
        .agg(
            F.count_distinct(seen).alias("visits"), F.min(seen).alias("first_visit"), F.max(seen).alias("last_visit"),
            F.bool_or(_unfinished()).alias("unfinished"),
        )
        .where("visits > 1 and not unfinished")
        .withColumn("gap", F.expr("(date_diff(last_visit, first_visit) + visits - 2) div nullif(visits - 1, 0)"))
        .withColumn("next_visit", F.date_add("last_visit", F.col("gap").cast("int")))
        .where(F.col("next_visit") <= F.date_add(day, horizon_days))
    )
    owners = customers.select(F.col("id").alias("customer_id"), "name", "phone", "email")
    return vehicles.select("id", "customer_id").join(rhythm, "id").join(owners, "customer_id", "left").select(
        F.col("id").alias("vehicle_id"), "customer_id", "name", "phone", "email", "visits", "last_visit", "next_visit"
    )


SERVICE_REMINDERS_SQL = """
WITH v AS (SELECT vehicle_id, count(DISTINCT date_in) AS visits, min(date_in) AS first_visit, max(date_in) AS last_visit
           FROM jobs WHERE date_in <= DATE '{as_of}' GROUP BY vehicle_id HAVING count(DISTINCT date_in) > 1),
n AS (SELECT *, last_visit + CAST(ceil((last_visit - first_visit) / (visits - 1)) AS INTEGER) AS next_visit FROM v)
SELECT n.vehicle_id, x.customer_id, c.name, c.phone, c.email, n.visits, n.last_visit, n.next_visit
FROM n JOIN vehicles x ON x.id = n.vehicle_id LEFT JOIN customers c ON c.id = x.customer_id
WHERE n.next_visit <= DATE '{horizon_end}'
  AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.vehicle_id = n.vehicle_id AND j.status NOT IN ('completed', 'invoiced', 'delivered'))
"""


def inactive_customers(customers: DataFrame, vehicles: DataFrame, jobs: DataFrame, invoices: DataFrame, cutoff) -> DataFrame:
    """Customers without any activity since ``cutoff``, unfinished job or unpaid invoice, with their numbers of rows.

    Activity is the customer's own entry, a job's arrival or completion, and an invoice's issue or payment.
    Each table is reduced to one row a customer before they meet.
    """
    own = customers.groupBy("id").agg(F.max(F.to_date("created_at")).alias("entered"))
    worked = jobs.groupBy(F.col("customer_id").alias("id")).agg(
        F.greatest(F.max("date_in"), F.max("completed_at")).alias("worked"), F.bool_or(_unfinished()).alias("unfinished"), F.count("*").alias("jobs")
    )
    billed = invoices.groupBy(F.col("customer_id").alias("id")).agg(
        F.greatest(F.max("date_issued"), F.max("date_paid")).alias("billed"), F.bool_or(~F.coalesce("paid", F.lit(False))).alias("unpaid")
    )
    owned = vehicles.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("vehicles"))
    last = own.join(worked, "id", "left").join(billed, "id", "left").withColumn("last_activity", F.greatest("entered", "worked", "billed"))
    gone = last.where((F.col("last_activity") < F.lit(cutoff).cast("date")) & ~F.coalesce("unfinished", F.lit(False)) & ~F.coalesce("unpaid", F.lit(False)))
    return gone.join(owned, "id", "left").fillna(0, ["vehicles", "jobs"]).select(F.col("id").alias("customer_id"), "last_activity", "vehicles", "jobs")


INACTIVE_CUSTOMERS_SQL = """
WITH a AS (
  SELECT id, CAST(created_at AS DATE) AS day, false AS blocked FROM customers
  UNION ALL SELECT customer_id, greatest(date_in, completed_at), status NOT IN ('completed', 'invoiced', 'delivered') FROM jobs
  UNION ALL SELECT customer_id, greatest(date_issued, date_paid), NOT paid FROM invoices)
SELECT id AS customer_id, max(day) AS last_activity,
       (SELECT count(*) FROM vehicles v WHERE v.customer_id = a.id) AS vehicles, (SELECT count(*) FROM jobs j WHERE j.customer_id = a.id) AS jobs
FROM a WHERE id IN (SELECT id FROM customers) GROUP BY id HAVING max(day) < DATE '{cutoff}' AND NOT bool_or(blocked)
"""


def erase_personal_data(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """``customers``, ``vehicles`` and ``jobs`` without the personal data of the customers in ``erased``.

    Names become ``ERASED_NAME``. No row goes, and amounts and dates stay.
    """
    out = {}
    for name, columns in PERSONAL.items():
        table, key = tables[name], "id" if name == "customers" else "customer_id"
        gone = erased.select(F.col("customer_id").alias(key), F.lit(True).alias("_gone"))
        values = {c: F.when(F.col("_gone").isNull(), F.col(c)) for c in columns}
        if name == "customers":
            values["name"] = F.when(F.col("_gone"), F.lit(ERASED_NAME)).otherwise(F.col("name"))
        out[name] = with_values(table.join(gone, key, "left"), table.columns, values)
    return out
