"""Customers recorded more than once, and what each customer owes over time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchwork.functions.frames import with_values
from wrenchwork.schemas import STRING_LIMITS
from wrenchwork.session import shared_dir

#: A phone is told by its last digits, so that country codes and spacing don't matter.
PHONE_DIGITS = 9


def _first(*columns: str) -> Column:
    return F.min(F.struct(*columns))


def contact_keys(customers: DataFrame) -> DataFrame:
    """``id`` and ``key`` for each e-mail and phone by which a customer can be told."""
    email = F.trim(F.lower("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    usable = (F.char_length("phone") <= STRING_LIMITS["customers"]["phone"]) & (F.char_length(digits) >= PHONE_DIGITS)
    keys = F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(usable, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))),
    )
    return customers.select("id", F.explode(F.array_compact(keys)).alias("key")).where("id is not null").distinct()


def same_customers(customers: DataFrame) -> DataFrame:
    """``id`` and ``kept`` for every customer that shares a contact, directly or through others.

    ``kept`` is the group's earliest record. Each round gives a customer the earliest record known to anyone
    with the same e-mail or phone, then the one that this record knows of itself, so even a long chain
    takes few rounds. Records meet at their contact, never in pairs. Each round is checkpointed.
    """
    shared_dir(customers.sparkSession)  # checkpoints lie in the shared folder
    keys = contact_keys(customers)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    links = keys.join(shared, "key").checkpoint()
    people = customers.where("id is not null").groupBy("id").agg(F.min("created_at").alias("created_at"))
    known = people.join(links.select("id").distinct(), "id").select("id", F.struct("created_at", "id").alias("kept")).checkpoint()
    while True:
        by_key = links.join(known, "id").groupBy("key").agg(F.min("kept").alias("kept"))
        near = links.join(by_key, "key").groupBy("id").agg(F.min("kept").alias("near"))
        further = near.select(F.col("id").alias("_id"), F.col("near").alias("further"))
        moved = (
            near.join(further, F.col("near.id") == F.col("_id"))
            .join(known, "id")
            .select("id", F.least("near", "further").alias("kept"), (F.least("near", "further") < F.col("kept")).alias("moved"))
            .checkpoint()
        )
        known = moved.select("id", "kept")
        if moved.where("moved").isEmpty():
            return known.select("id", F.col("kept.id").alias("kept"))


@dataclass
class MergeRun:
    merged: DataFrame
    tables: dict[str, DataFrame]


def merge_duplicate_customers(customers: DataFrame, owned: dict[str, DataFrame]) -> MergeRun:
    """Keeps one record of each customer and gives it the rows of the others.

    Customers are the same if they share an e-mail or a phone, also through a chain of others; the one
    created first stays, of several the one with the smallest id. ``owned`` are tables with ``customer_id``.
    ``merged`` has a row for each record merged away, with the number of its rows in each table. Running
    the merge on its own output changes nothing, since records that stay share no contact.
    """
    merged = same_customers(customers).where("id != kept").select("id", F.col("kept").alias("merged_into")).checkpoint()
    tables = {"customers": customers.join(merged, "id", "left_anti").select(*customers.columns)}
    counts = merged
    for name, table in owned.items():
        renamed = merged.withColumnRenamed("id", "customer_id")
        moved = table.join(renamed, "customer_id", "left")
        tables[name] = with_values(moved, table.columns, {"customer_id": F.coalesce("merged_into", "customer_id")})
        held = table.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias(name))
        counts = counts.join(held, "id", "left").fillna(0, [name])
    return MergeRun(merged=counts, tables=tables)


def customer_statements(invoices: DataFrame) -> DataFrame:
    """Monthly account of every customer: opening balance, amounts invoiced and paid, closing balance.

    An invoice is charged in the month of issue. A paid one is settled in full in the month of payment, or of
    issue if that is missing. Amounts are summed by month first, so a balance runs over a customer's
    months and not over its invoices.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    month = lambda day: F.date_format(day, "yyyy-MM")
    charge = F.struct(month("date_issued").alias("month"), F.col("subtotal").alias("invoiced"), zero.alias("paid"))
    payment = F.struct(month(F.coalesce("date_paid", "date_issued")).alias("month"), zero.alias("invoiced"), F.col("subtotal").alias("paid"))
    entries = invoices.select("customer_id", F.explode(F.array_compact(F.array(charge, F.when(F.col("paid"), payment)))).alias("entry"))
    money = lambda amount: amount.cast("decimal(20,2)")
    months = entries.groupBy("customer_id", "entry.month").agg(
        money(F.sum("entry.invoiced")).alias("invoiced"), money(F.sum("entry.paid")).alias("paid")
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = money(F.sum(F.col("invoiced") - F.col("paid")).over(so_far))
    return months.withColumn("closing", closing).select(
        "customer_id", "month", money(F.col("closing") - F.col("invoiced") + F.col("paid")).alias("opening"), "invoiced", "paid", "closing"
    )


CUSTOMER_STATEMENTS_SQL = """
WITH e AS (
  SELECT customer_id, strftime(date_issued, '%Y-%m') AS month, subtotal AS invoiced, 0 AS paid FROM invoices
  UNION ALL
  SELECT customer_id, strftime(coalesce(date_paid, date_issued), '%Y-%m'), 0, subtotal FROM invoices WHERE paid),
m AS (SELECT customer_id, month, sum(invoiced) AS invoiced, sum(paid) AS paid FROM e GROUP BY ALL),
b AS (SELECT *, sum(invoiced - paid) OVER (PARTITION BY customer_id ORDER BY month) AS closing FROM m)
SELECT customer_id, month, CAST(closing - invoiced + paid AS DECIMAL(20,2)) AS opening, CAST(invoiced AS DECIMAL(20,2)) AS invoiced,
       CAST(paid AS DECIMAL(20,2)) AS paid, CAST(closing AS DECIMAL(20,2)) AS closing
FROM b
"""
