"""Nested documents: a job card, an invoice or an estimate with its lines and parties.

Line tables are collected per parent *before* joining the header, so services and parts never
multiply each other; a document without lines gets empty arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_lines(lines: DataFrame, parent: str, fields: list[str], name: str) -> DataFrame:
    """``parent`` and a sorted array of line structs (sorted by the first field)."""
    return lines.groupBy(parent).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def _or_empty(col: str, element_type: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(f"array<{element_type}>")).alias(col)


def _struct_or_null(present: str, *fields: Column) -> Column:
    return F.when(F.col(present).isNotNull(), F.struct(*fields))


SERVICE_LINE = "struct<id:string,description:string,department:string,rate:decimal(10,2)>"
PART_LINE = "struct<id:string,description:string,part_no:string,qty:decimal(10,3),rate:decimal(10,2)>"


def job_documents(
    jobs: DataFrame,
    job_services: DataFrame,
    job_parts: DataFrame,
    customers: DataFrame,
    vehicles: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Each job with its customer, vehicle (and owner id), assigned staff and line arrays."""
    svc = collect_lines(job_services, "job_id", ["id", "description", "department", "rate"], "services")
    prt = collect_lines(job_parts, "job_id", ["id", "description", "part_no", "qty", "rate"], "parts")
    cust = customers.select(F.col("id").alias("c_id"), F.col("name").alias("c_name"), F.col("phone").alias("c_phone"))
    veh = vehicles.select(
        F.col("id").alias("v_id"), F.col("plate").alias("v_plate"), F.col("make").alias("v_make"),
        F.col("model").alias("v_model"), F.col("customer_id").alias("v_owner"),
    )
    st = staff.select(F.col("id").alias("s_id"), F.col("name").alias("s_name"))
    j = jobs.select("id", "job_num", "status", "customer_id", "vehicle_id", "staff_id")
    return (
        j.join(svc.withColumnRenamed("job_id", "id"), "id", "left")
        .join(prt.withColumnRenamed("job_id", "id"), "id", "left")
        .join(cust, F.col("customer_id") == F.col("c_id"), "left")
        .join(veh, F.col("vehicle_id") == F.col("v_id"), "left")
        .join(st, F.col("staff_id") == F.col("s_id"), "left")
        .select(
            "id",
            "job_num",
            "status",
            _struct_or_null("c_id", F.col("c_id").alias("id"), F.col("c_name").alias("name"), F.col("c_phone").alias("phone")).alias("customer"),
            _struct_or_null(
                "v_id", F.col("v_id").alias("id"), F.col("v_plate").alias("plate"), F.col("v_make").alias("make"),
                F.col("v_model").alias("model"), F.col("v_owner").alias("customer_id"),
            ).alias("vehicle"),
            _struct_or_null("s_id", F.col("s_id").alias("id"), F.col("s_name").alias("name")).alias("staff"),
            _or_empty("services", SERVICE_LINE),
            _or_empty("parts", PART_LINE),
        )
    )


def invoice_documents(
    invoices: DataFrame,
    jobs: DataFrame,
    job_services: DataFrame,
    job_parts: DataFrame,
    customers: DataFrame,
    vehicles: DataFrame,
) -> DataFrame:
    """Each invoice with its own customer and vehicle and the current state of its job.

    The stored totals are shown even when the job's lines changed after issue.
    """
    svc = job_services.groupBy("job_id").agg(F.count(F.lit(1)).alias("service_lines"))
    prt = job_parts.groupBy("job_id").agg(F.count(F.lit(1)).alias("part_lines"))
    job = jobs.select(F.col("id").alias("job_id"), F.col("status").alias("job_status"))
    cust = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    veh = vehicles.select(F.col("id").alias("vehicle_id"), "plate")
    return (
        invoices.join(cust, "customer_id", "left")
        .join(veh, "vehicle_id", "left")
        .join(job, "job_id", "left")
        .join(svc, "job_id", "left")
        .join(prt, "job_id", "left")
        .orderBy(F.col("created_at").desc(), "id")
        .select(
            "id", "inv_num", "date_issued", "subtotal", "grand_total", "paid", "customer_name", "plate", "job_status",
            F.coalesce("service_lines", F.lit(0)).cast("bigint").alias("service_lines"),
            F.coalesce("part_lines", F.lit(0)).cast("bigint").alias("part_lines"),
        )
    )


INVOICE_DOCUMENTS_SQL = """
WITH s AS (SELECT job_id, COUNT(*) AS n FROM job_services GROUP BY job_id),
     p AS (SELECT job_id, COUNT(*) AS n FROM job_parts GROUP BY job_id)
SELECT i.id, i.inv_num, i.date_issued, i.subtotal, i.grand_total, i.paid, c.name AS customer_name, v.plate,
       j.status AS job_status, COALESCE(s.n, 0) AS service_lines, COALESCE(p.n, 0) AS part_lines
FROM invoices i LEFT JOIN customers c ON c.id = i.customer_id LEFT JOIN vehicles v ON v.id = i.vehicle_id
LEFT JOIN jobs j ON j.id = i.job_id LEFT JOIN s ON s.job_id = i.job_id LEFT JOIN p ON p.job_id = i.job_id
ORDER BY i.created_at DESC, i.id
"""

JOB_DOCUMENTS_SQL = """
WITH s AS (SELECT job_id, list({{'id': id, 'description': description, 'department': department, 'rate': rate}} ORDER BY id) AS services
           FROM job_services GROUP BY job_id),
     p AS (SELECT job_id, list({{'id': id, 'description': description, 'part_no': part_no, 'qty': qty, 'rate': rate}} ORDER BY id) AS parts
           FROM job_parts GROUP BY job_id)
SELECT j.id, j.job_num, j.status,
       CASE WHEN c.id IS NOT NULL THEN {{'id': c.id, 'name': c.name, 'phone': c.phone}} END AS customer,
       CASE WHEN v.id IS NOT NULL THEN {{'id': v.id, 'plate': v.plate, 'make': v.make, 'model': v.model, 'customer_id': v.customer_id}} END AS vehicle,
       CASE WHEN st.id IS NOT NULL THEN {{'id': st.id, 'name': st.name}} END AS staff,
       COALESCE(s.services, []) AS services, COALESCE(p.parts, []) AS parts
FROM jobs j LEFT JOIN s ON s.job_id = j.id LEFT JOIN p ON p.job_id = j.id
LEFT JOIN customers c ON c.id = j.customer_id LEFT JOIN vehicles v ON v.id = j.vehicle_id
LEFT JOIN staff st ON st.id = j.staff_id
"""
