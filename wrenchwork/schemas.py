"""Declared schemas, value domains and limits of the workshop tables.

Every table is read with an explicit ``StructType``; nothing is inferred. Money is
``decimal(10,2)``, quantities ``decimal(10,3)``, business dates ``date`` and audit
stamps ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
QTY = DecimalType(10, 3)
PERCENT = DecimalType(5, 2)
TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, B, I, L = StringType(), DateType(), BooleanType(), IntegerType(), LongType()

BILL_ITEM = _struct(("id", S), ("part_name", S), ("part_no", S), ("qty", QTY), ("cost_price", MONEY))

SCHEMAS: dict[str, StructType] = {
    "customers": _struct(
        ("id", S), ("name", S), ("phone", S), ("email", S), ("address", S), ("notes", S),
        ("customer_type", S), ("trn", S), ("created_at", TS),
    ),
    "vehicles": _struct(
        ("id", S), ("customer_id", S), ("make", S), ("model", S), ("year", I), ("plate", S),
        ("vin", S), ("mileage", I), ("created_at", TS),
    ),
    "staff": _struct(("id", S), ("name", S), ("role", S), ("phone", S), ("created_at", TS)),
    "inventory": _struct(
        ("id", S), ("name", S), ("part_no", S), ("category", S), ("unit", S), ("cost_price", MONEY),
        ("sell_price", MONEY), ("qty", QTY), ("reorder_qty", QTY), ("notes", S), ("created_at", TS),
    ),
    "fixed_costs": _struct(
        ("id", S), ("name", S), ("category", S), ("amount", MONEY), ("frequency", S),
        ("next_due_date", D), ("reminder_days", I), ("vendor", S), ("notes", S), ("active", B),
        ("paid", B), ("last_paid_date", D), ("created_at", TS),
    ),
    "jobs": _struct(
        ("id", S), ("job_num", S), ("customer_id", S), ("vehicle_id", S), ("staff_id", S),
        ("department", S), ("status", S), ("priority", S), ("date_in", D), ("date_out", D),
        ("mileage_in", I), ("notes", S), ("diagnosis", S), ("discount", MONEY), ("completed_at", D),
        ("created_at", TS), ("updated_at", TS),
    ),
    "job_services": _struct(("id", S), ("job_id", S), ("description", S), ("department", S), ("rate", MONEY)),
    "job_parts": _struct(
        ("id", S), ("job_id", S), ("description", S), ("part_no", S), ("qty", QTY), ("rate", MONEY),
    ),
    "invoices": _struct(
        ("id", S), ("job_id", S), ("customer_id", S), ("vehicle_id", S), ("inv_num", S),
        ("date_issued", D), ("subtotal", MONEY), ("tax_rate", PERCENT), ("tax_amount", MONEY),
        ("grand_total", MONEY), ("paid", B), ("payment_method", S), ("date_paid", D), ("created_at", TS),
    ),
    "expenses": _struct(
        ("id", S), ("date", D), ("category", S), ("description", S), ("vendor", S), ("amount", MONEY),
        ("created_at", TS),
    ),
    "purchase_bills": _struct(
        ("id", S), ("supplier_id", S), ("bill_no", S), ("bill_date", D), ("due_date", D), ("notes", S),
        ("paid", B), ("created_at", TS), ("items", ArrayType(BILL_ITEM, True)),
    ),
    "requests": _struct(("seq", L), ("ts", TS), ("kind", S), ("target_id", S), ("payload", S)),
}

# The twelve stored tables, in the order reports list them.
TABLE_NAMES = tuple(SCHEMAS)

# Deliveries of supplier bill lines, kept by the warehouse beside the workshop's own tables.
SCHEMAS["goods_receipts"] = _struct(
    ("receipt_no", L), ("bill_id", S), ("line_id", S), ("received_on", D), ("qty", QTY), ("note", S), ("created_at", TS)
)

# Columns that must never be null, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("id", "name", "customer_type", "created_at"),
    "vehicles": ("id", "customer_id", "created_at"),
    "staff": ("id", "name", "created_at"),
    "inventory": ("id", "name", "cost_price", "sell_price", "qty", "reorder_qty", "created_at"),
    "fixed_costs": ("id", "name", "amount", "frequency", "reminder_days", "active", "paid", "created_at"),
    "jobs": (
        "id", "customer_id", "vehicle_id", "status", "priority", "date_in", "discount",
        "created_at", "updated_at",
    ),
    "job_services": ("id", "job_id", "description", "rate"),
    "job_parts": ("id", "job_id", "description", "qty", "rate"),
    "invoices": (
        "id", "job_id", "customer_id", "vehicle_id", "inv_num", "date_issued", "subtotal", "paid",
        "created_at",
    ),
    "expenses": ("id", "date", "amount", "created_at"),
    "purchase_bills": ("id", "supplier_id", "bill_date", "paid", "created_at", "items"),
    "requests": ("seq", "ts", "kind"),
}

# Job statuses: open ones first, then the terminal ones.
OPEN_STATUSES = ("pending", "inprogress", "waitingparts", "qc", "ready")
TERMINAL_STATUSES = ("completed", "invoiced", "delivered")
JOB_STATUSES = OPEN_STATUSES + TERMINAL_STATUSES
JOB_PRIORITIES = ("normal", "urgent")
ESTIMATE_STATUSES = ("draft", "sent", "approved", "rejected", "converted")
FREQUENCIES = ("monthly", "weekly", "quarterly", "yearly", "one-time")
MOVEMENT_TYPES = ("add", "remove", "set")

# Enumerated columns and their allowed values, compared exactly.
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "jobs": {"status": JOB_STATUSES, "priority": JOB_PRIORITIES},
    "fixed_costs": {"frequency": FREQUENCIES},
}

# Maximum string lengths in characters, from the column declarations.
_KEY = 36
STRING_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"id": _KEY, "name": 200, "phone": 50, "email": 200, "customer_type": 20, "trn": 50},
    "vehicles": {
        "id": _KEY, "customer_id": _KEY, "make": 100, "model": 100, "plate": 50, "vin": 100,
    },
    "staff": {"id": _KEY, "name": 200, "role": 100, "phone": 50},
    "inventory": {"id": _KEY, "name": 200, "part_no": 100, "category": 100, "unit": 50},
    "fixed_costs": {"id": _KEY, "name": 200, "category": 100, "vendor": 200},
    "jobs": {
        "id": _KEY, "job_num": 20, "customer_id": _KEY, "vehicle_id": _KEY, "staff_id": _KEY,
        "department": 100,
    },
    "job_services": {"id": _KEY, "job_id": _KEY, "department": 100},
    "job_parts": {"id": _KEY, "job_id": _KEY, "part_no": 100},
    "invoices": {
        "id": _KEY, "job_id": _KEY, "customer_id": _KEY, "vehicle_id": _KEY, "inv_num": 50,
        "payment_method": 50,
    },
    "expenses": {"id": _KEY, "category": 100, "vendor": 200},
    "purchase_bills": {"id": _KEY, "supplier_id": _KEY, "bill_no": 100},
}
# Limits on the fields of each purchase bill item.
BILL_ITEM_LIMITS = {"id": _KEY, "part_name": 200, "part_no": 100}

# Declared primary and unique keys.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("id",),
    "vehicles": ("id",),
    "staff": ("id",),
    "inventory": ("id",),
    "fixed_costs": ("id",),
    "jobs": ("id", "job_num"),
    "job_services": ("id",),
    "job_parts": ("id",),
    "invoices": ("id", "job_id", "inv_num"),
    "expenses": ("id",),
    "purchase_bills": ("id",),
}

# Foreign keys: (table, column, referenced table). Nullable references pass when null.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("vehicles", "customer_id", "customers"),
    ("jobs", "customer_id", "customers"),
    ("jobs", "vehicle_id", "vehicles"),
    ("jobs", "staff_id", "staff"),
    ("job_services", "job_id", "jobs"),
    ("job_parts", "job_id", "jobs"),
    ("invoices", "job_id", "jobs"),
    ("invoices", "customer_id", "customers"),
    ("invoices", "vehicle_id", "vehicles"),
)

# Defaults for invoice columns added after the first release; they are not recomputed.
LEGACY_INVOICE_DEFAULTS = {"tax_rate": "5.00", "tax_amount": "0.00", "grand_total": "0.00"}

# Column defaults applied when a new row omits the column.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"customer_type": "individual"},
    "jobs": {"status": "pending", "priority": "normal", "discount": "0.00"},
    "fixed_costs": {"frequency": "monthly", "reminder_days": 7, "active": True, "paid": False},
    "inventory": {"cost_price": "0.00", "sell_price": "0.00", "qty": "0.000", "reorder_qty": "0.000"},
    "invoices": {"paid": False, "tax_rate": "5.00"},
    "purchase_bills": {"paid": False},
}
