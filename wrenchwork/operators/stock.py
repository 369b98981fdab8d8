"""Stock movements, bill receipts, supplier payments and recurring-cost commands.

Stock adjustments are a guarded fold: a removal beyond the balance is refused, so whether one
applies depends on the refusals before it and no window sum can express it. The fold is made
parallel and memory-bounded as follows:

* a ``set`` replaces the balance whatever came before, so each item's history is cut into
  independent segments that start at a ``set`` (or at the opening balance); segment ids are
  found per block of seqs, so no step sorts a whole item in one task;
* rows are hash-partitioned by ``(item, segment)`` and sorted by ``seq`` within partitions;
* ``mapInPandas`` walks the sorted Arrow batches once, carrying only the current balance, in
  exact integer thousandths. A long segment streams through; it is never held in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchwork.functions.frames import stored, with_values
from wrenchwork.functions.ids import derived_id
from wrenchwork.operators.matching import MATCH_AMBIGUOUS, MATCH_NAME, MATCH_PART_NO, match_lines
from wrenchwork.sources.requests import (
    BAD_PAYLOAD,
    NOT_FOUND,
    command_requests,
    field,
    is_null_or_absent,
    iso_date,
    number,
    refusals,
)
from wrenchwork.schemas import MOVEMENT_TYPES

APPLIED = "applied"
INSUFFICIENT = "insufficient"
BAD_TYPE = "bad_type"
AMBIGUOUS_LINE = "ambiguous_line"

_SCALE = 1000  # quantities are exact thousandths

# Ship the fold to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLD_SCHEMA = "seq long, item_id string, day date, outcome string, qty_after_milli long, receipt boolean"


def _fold_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walks rows sorted by (item, segment, seq) and emits each movement's outcome and balance."""
    key = None
    balance = 0
    for pdf in batches:
        outcomes: list[str] = []
        after: list[int] = []
        for item, seg, opening, pre, mtype, qty in zip(
            pdf["item_id"].tolist(),
            pdf["seg"].tolist(),
            pdf["opening_milli"].tolist(),
            pdf["pre"].tolist(),
            pdf["mtype"].tolist(),
            pdf["qty_milli"].tolist(),
        ):
            if (item, seg) != key:
                key = (item, seg)
                balance = None if opening is None or opening != opening else int(opening)
            if balance is None:  # no such item
                outcomes.append(NOT_FOUND)
                after.append(None)
                continue
            if pre is not None and pre == pre:
                outcomes.append(pre)
            elif mtype == "add":
                balance += int(qty)
                outcomes.append(APPLIED)
            elif mtype == "remove":
                if balance >= int(qty):
                    balance -= int(qty)
                    outcomes.append(APPLIED)
                else:
                    outcomes.append(INSUFFICIENT)
            else:  # set
                balance = int(qty)
                outcomes.append(APPLIED)
            after.append(balance)
        yield pd.DataFrame(
            {
                "seq": pdf["seq"],
                "item_id": pdf["item_id"],
                "day": pdf["day"],
                "outcome": outcomes,
                "qty_after_milli": pd.array(after, dtype="Int64"),
                "receipt": pdf["_receipt"],
            }
        )


# Rows per block when numbering segments; a block is the unit of work of the inner window.
SEGMENT_BLOCK = 1 << 16


def with_segments(moves: DataFrame, block: int = SEGMENT_BLOCK) -> DataFrame:
    """Adds ``seg``: the seq of the latest valid ``set`` at or before each row of its item (-1 if none).

    Computed without a window over a whole item: the latest set per (item, block of seqs) is a
    grouped aggregate; a running max over that small per-block table carries the last set into
    each block; a window within (item, block) finishes the rows. A hot item spreads over its
    blocks instead of landing in one task.
    """
    is_set = F.col("pre").isNull() & (F.col("mtype") == "set")
    blocked = moves.withColumn("_block", F.floor(F.col("seq") / F.lit(block))).withColumn(
        "_set_seq", F.when(is_set, F.col("seq"))
    )
    per_block = blocked.groupBy("item_id", "_block").agg(F.max("_set_seq").alias("_block_set"))
    before = Window.partitionBy("item_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        F.col("item_id").alias("_c_item"), F.col("_block").alias("_c_block"), F.max("_block_set").over(before).alias("_carry")
    )
    within = Window.partitionBy("item_id", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = F.col("item_id").eqNullSafe(F.col("_c_item")) & (F.col("_block") == F.col("_c_block"))
    return (
        blocked.join(carry, matched)
        .withColumn("seg", F.coalesce(F.max("_set_seq").over(within), F.col("_carry"), F.lit(-1)))
        .drop("_block", "_set_seq", "_carry", "_c_item", "_c_block")
    )


def _milli(col: Column) -> Column:
    return (col * F.lit(_SCALE)).cast("long")


def adjustment_moves(requests: DataFrame) -> DataFrame:
    """Distinct ``adjust_stock`` requests as moves: seq, item_id, day, bad, mtype, qty."""
    return command_requests(requests, "adjust_stock").select(
        "seq",
        F.col("target_id").alias("item_id"),
        "day",
        "bad",
        field("type").alias("mtype"),
        number("qty", 18, 3).alias("qty"),
    )


def stock_movements(
    inventory: DataFrame, requests: DataFrame, receipts: DataFrame | None = None, segment_block: int = SEGMENT_BLOCK
) -> DataFrame:
    """Every distinct ``adjust_stock`` request with its outcome and the balance after it.

    Columns: seq, item_id, day, outcome, qty_after (decimal(18,3); null for unknown items).
    ``receipts`` (seq, item_id, day, qty) are stock received on bills; they are folded in as
    additions at their own seq but are not reported as movements.
    """
    return _ledger_rows(inventory, requests, receipts, segment_block).filter(~F.col("receipt")).drop("receipt")


def _ledger_rows(
    inventory: DataFrame, requests: DataFrame, receipts: DataFrame | None, segment_block: int = SEGMENT_BLOCK
) -> DataFrame:
    """Adjustments and receipts with outcome, balance after, and a ``receipt`` flag."""
    moves = adjustment_moves(requests).withColumn("_receipt", F.lit(False))
    if receipts is not None:
        per_request = receipts.groupBy("seq", "item_id", "day").agg(F.sum("qty").alias("qty"))
        moves = moves.unionByName(
            per_request.select(
                "seq", "item_id", "day", F.lit(False).alias("bad"), F.lit("add").alias("mtype"),
                F.col("qty").cast("decimal(18,3)").alias("qty"), F.lit(True).alias("_receipt"),
            )
        )
    # a repeated item id (invalid data) opens with its latest-created row, the same on every retry
    opening = inventory.groupBy(F.col("id").alias("item_id")).agg(F.max_by("qty", F.struct("created_at", "qty")).alias("opening"))
    checked = moves.join(opening, "item_id", "left").withColumn(
        "pre",
        F.when(F.col("opening").isNull(), F.lit(NOT_FOUND))
        .when(F.col("bad") | F.col("qty").isNull(), F.lit(BAD_PAYLOAD))
        .when(~F.coalesce(F.col("mtype").isin(*MOVEMENT_TYPES), F.lit(False)), F.lit(BAD_TYPE)),
    )
    known = checked.filter(F.col("opening").isNotNull() | ~F.col("_receipt"))
    # segments are found from the same rows that are folded, so the payloads are read once for both
    known = stored(known.select("seq", "item_id", "day", "pre", "mtype", "qty", "opening", "_receipt"), "stock_moves")
    segmented = with_segments(known, segment_block)
    folded = (
        segmented.select(
            "seq", "item_id", "day", "seg", "pre", "mtype", "_receipt",
            _milli(F.col("qty")).alias("qty_milli"), _milli(F.col("opening")).alias("opening_milli"),
        )
        .repartition("item_id", "seg")
        .sortWithinPartitions("item_id", "seg", "seq", "_receipt")
        .mapInPandas(_fold_segments, FOLD_SCHEMA)
    )
    result = folded.select(
        "seq", "item_id", "day", "outcome",
        (F.col("qty_after_milli").cast("decimal(20,0)") / F.lit(_SCALE)).cast("decimal(18,3)").alias("qty_after"),
        "receipt",
    )
    return result


def final_balances(inventory: DataFrame, requests: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """The inventory with balances after every adjustment and receipt, in seq order."""
    rows = _ledger_rows(inventory, requests, receipts).filter(F.col("qty_after").isNotNull())
    last = rows.groupBy(F.col("item_id").alias("id")).agg(F.max_by("qty_after", F.struct("seq", "receipt")).alias("_bal"))
    return with_values(
        inventory.join(last, "id", "left"), inventory.columns, {"qty": F.coalesce("_bal", "qty").cast("decimal(18,3)")}
    )


def balances_after(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """The inventory with each item's balance after its last movement."""
    final = (
        movements.filter(F.col("qty_after").isNotNull())
        .groupBy(F.col("item_id").alias("id"))
        .agg(F.max_by("qty_after", "seq").alias("_final"))
    )
    return with_values(
        inventory.join(final, "id", "left"), inventory.columns, {"qty": F.coalesce("_final", "qty").cast("decimal(18,3)")}
    )


@dataclass
class StockRun:
    movements: DataFrame
    inventory: DataFrame
    rejects: DataFrame


def apply_stock_movements(inventory: DataFrame, requests: DataFrame) -> StockRun:
    """Applies stock adjustments in seq order; returns outcomes, final inventory and refusals."""
    movements = stock_movements(inventory, requests)
    new_inventory = balances_after(inventory, movements)
    rejects = movements.filter(F.col("outcome") != APPLIED).select(
        "seq", F.lit("adjust_stock").alias("kind"), F.col("item_id").alias("target_id"), F.col("outcome").alias("reason")
    )
    return StockRun(movements=movements.select("seq", "item_id", "outcome", "qty_after"), inventory=new_inventory, rejects=rejects)


def stock_balance_history(movements: DataFrame) -> DataFrame:
    """Per item and day of known-item movements: requests, applied ones and the closing balance."""
    return (
        movements.filter(F.col("qty_after").isNotNull())
        .groupBy("item_id", "day")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.count_if(F.col("outcome") == APPLIED).alias("applied"),
            F.max_by("qty_after", "seq").alias("qty_close"),
        )
    )


def current_balances(movements: DataFrame) -> DataFrame:
    """Latest balance per item from a movement log (for the streaming ledger's balance table)."""
    return movements.filter(F.col("qty_after").isNotNull()).groupBy("item_id").agg(
        F.max_by("qty_after", "seq").alias("qty"), F.max("seq").alias("last_seq")
    )


BILL_ITEMS = "array<struct<part_name:string,part_no:string,qty:decimal(38,10),cost_price:decimal(38,10)>>"


@dataclass
class ReceiptRun:
    lines: DataFrame
    receipts: DataFrame
    stock_in: DataFrame
    bills: DataFrame
    inventory: DataFrame
    rejects: DataFrame


def receive_bills(inventory: DataFrame, requests: DataFrame) -> ReceiptRun:
    """Stores received bills and adds matched line quantities to stock.

    A bill with an ambiguous line is refused whole; unmatched lines stay on the bill and move
    no stock; cost prices are unchanged.
    """
    items = F.expr(f"try_variant_get(doc, '$.items', '{BILL_ITEMS}')")
    reqs = command_requests(requests, "receive_bill").withColumn("bill_date", iso_date("bill_date")).withColumn(
        "items_v", F.when(~is_null_or_absent("items"), items)
    )
    misfit = F.exists(
        "items_v",
        lambda x: (x["qty"].isNotNull() & F.round(x["qty"], 3).try_cast("decimal(10,3)").isNull())
        | (x["cost_price"].isNotNull() & F.round(x["cost_price"], 2).try_cast("decimal(10,2)").isNull()),
    )
    bad_items = ~is_null_or_absent("items") & (F.col("items_v").isNull() | F.coalesce(misfit, F.lit(False)))
    # stored with its fields read, as every table below starts from the bills
    reqs = stored(
        reqs.select(
            "seq", "kind", "target_id", "ts", "day", "bill_date", "items_v",
            F.when(F.col("bad") | F.col("bill_date").isNull() | bad_items, F.lit(BAD_PAYLOAD)).alias("pre"),
            field("supplier_id").alias("supplier_id"),
            field("bill_no").alias("bill_no"),
            iso_date("due_date").alias("due_date"),
            field("notes").alias("notes"),
            F.coalesce(field("paid", "boolean"), F.lit(False)).alias("paid"),
        ),
        "received_bills",
    )
    lines = reqs.filter(F.col("pre").isNull()).select(
        "seq", F.col("target_id").alias("bill_id"), F.posexplode("items_v").alias("position", "it")
    ).select(
        "seq", "bill_id", "position",
        F.col("it.part_name").alias("part_name"),
        F.col("it.part_no").alias("part_no"),
        F.round("it.qty", 3).try_cast("decimal(10,3)").alias("qty"),
        F.round("it.cost_price", 2).try_cast("decimal(10,2)").alias("cost_price"),
    )
    matched = match_lines(lines, inventory)
    ambiguous = matched.filter(F.col("match") == MATCH_AMBIGUOUS).select("seq").distinct().withColumn("_amb", F.lit(True))
    decided = reqs.join(ambiguous, "seq", "left").withColumn(
        "reason", F.when(F.col("pre").isNotNull(), F.col("pre")).when(F.col("_amb").isNotNull(), F.lit(AMBIGUOUS_LINE))
    )
    accepted_lines = matched.join(ambiguous, "seq", "left_anti")
    received = (
        accepted_lines.filter(F.col("match").isin(MATCH_PART_NO, MATCH_NAME))
        .groupBy(F.col("item_id").alias("id"))
        .agg(F.sum("qty").cast("decimal(18,3)").alias("qty_received"))
    )
    receipts = inventory.select("id", F.col("qty").alias("qty_before")).join(received, "id").select(
        "id", "qty_before", "qty_received", (F.col("qty_before") + F.col("qty_received")).cast("decimal(18,3)").alias("qty_after")
    )
    new_inventory = with_values(
        inventory.join(received, "id", "left"),
        inventory.columns,
        {"qty": (F.col("qty") + F.coalesce(F.col("qty_received"), F.lit(0))).cast("decimal(18,3)")},
    )
    item_structs = accepted_lines.groupBy("seq").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "position",
                    derived_id("purchase_bill_items", F.col("seq"), F.col("position")).alias("id"),
                    "part_name", "part_no", "qty", "cost_price",
                )
            )
        ).alias("_items")
    )
    bills = (
        decided.filter(F.col("reason").isNull())
        .join(item_structs, "seq", "left")
        .select(
            F.col("target_id").alias("id"),
            "supplier_id", "bill_no", "bill_date", "due_date", "notes", "paid",
            F.col("ts").alias("created_at"),
            F.coalesce(
                F.transform("_items", lambda x: x.dropFields("position")),
                F.array().cast("array<struct<id:string,part_name:string,part_no:string,qty:decimal(10,3),cost_price:decimal(10,2)>>"),
            ).alias("items"),
        )
    )
    stock_in = accepted_lines.filter(F.col("match").isin(MATCH_PART_NO, MATCH_NAME)).join(
        reqs.select("seq", "day"), "seq"
    ).select("seq", "item_id", "day", "qty")
    return ReceiptRun(lines=matched, receipts=receipts, stock_in=stock_in, bills=bills, inventory=new_inventory, rejects=refusals(decided, F.col("reason")))


@dataclass
class TableRun:
    table: DataFrame
    rejects: DataFrame


def _known(reqs: DataFrame, table: DataFrame) -> DataFrame:
    ids = table.select(F.col("id").alias("target_id")).distinct().withColumn("_known", F.lit(True))
    return reqs.join(ids, "target_id", "left").withColumn("reason", F.when(F.col("_known").isNull(), F.lit(NOT_FOUND)))


def pay_bills(purchase_bills: DataFrame, requests: DataFrame) -> TableRun:
    """Marks bills paid; the latest accepted request per bill sets the payment date."""
    checked = _known(command_requests(requests, "pay_bill", need_object=False), purchase_bills)
    winners = checked.filter(F.col("reason").isNull()).groupBy(F.col("target_id").alias("id")).agg(
        F.max_by("day", "seq").alias("_paid_on")
    )
    base = purchase_bills if "date_paid" in purchase_bills.columns else purchase_bills.withColumn("date_paid", F.lit(None).cast("date"))
    table = with_values(
        base.join(winners, "id", "left"),
        base.columns,
        {"paid": F.col("paid") | F.col("_paid_on").isNotNull(), "date_paid": F.coalesce("_paid_on", "date_paid")},
    )
    return TableRun(table=table, rejects=refusals(checked, F.col("reason")))


# A month-step schedule reaches its lowest clamped day within this many steps (a 28-day
# February is visited within four years for any step of 1, 3 or 12 months).
_CLAMP_HORIZON = 60


def _months_step(frequency: Column) -> Column:
    return (
        F.when(frequency == "monthly", 1)
        .when(frequency == "quarterly", 3)
        .when(frequency == "yearly", 12)
    )


def roll_due_date(start: Column, frequency: Column, n: Column) -> Column:
    """``start`` stepped ``n`` times by its frequency, clamping to month end at each step.

    Equal to folding ``add_months`` n times: the day of month is the start's day capped by the
    shortest month visited, so no per-payment loop is needed.
    """
    m = _months_step(frequency)
    first = F.trunc(start, "month")
    shortest = F.array_min(
        F.transform(
            F.sequence(F.lit(1), F.least(n, F.lit(_CLAMP_HORIZON))),
            lambda k: F.dayofmonth(F.last_day(F.add_months(first, k * m))),
        )
    )
    target = F.add_months(first, n * m)
    monthly = F.make_date(F.year(target), F.month(target), F.least(F.dayofmonth(start), shortest))
    return F.when(frequency == "weekly", F.date_add(start, n * 7)).when(m.isNotNull(), monthly)


def pay_fixed_costs(fixed_costs: DataFrame, requests: DataFrame) -> TableRun:
    """Records recurring-cost payments in seq order, rolling each next due date by its frequency.

    Only the number of accepted payments and the first and last payment days matter, so the
    fold is a grouped count plus a closed-form roll of the due date.
    """
    checked = _known(command_requests(requests, "pay_fixed_cost", need_object=False), fixed_costs)
    per_cost = checked.filter(F.col("reason").isNull()).groupBy(F.col("target_id").alias("id")).agg(
        F.count(F.lit(1)).cast("int").alias("_n"), F.min_by("day", "seq").alias("_first"), F.max_by("day", "seq").alias("_last")
    )
    freq = F.col("frequency")
    one_time = freq == "one-time"
    paid_any = F.col("_n").isNotNull()
    rolled = roll_due_date(F.coalesce(F.col("next_due_date"), F.col("_first")), freq, F.col("_n"))
    new_due = F.when(one_time, F.lit(None).cast("date")).when(_months_step(freq).isNotNull() | (freq == "weekly"), rolled).otherwise(
        F.col("next_due_date")
    )
    table = with_values(
        fixed_costs.join(per_cost, "id", "left"),
        fixed_costs.columns,
        {
            "paid": F.when(paid_any, F.lit(True)).otherwise(F.col("paid")),
            "last_paid_date": F.when(paid_any, F.col("_last")).otherwise(F.col("last_paid_date")),
            "active": F.when(paid_any & one_time, F.lit(False)).otherwise(F.col("active")),
            "next_due_date": F.when(paid_any, new_due).otherwise(F.col("next_due_date")),
        },
        paid_any.alias("_touched"),
    )
    return TableRun(table=table, rejects=refusals(checked, F.col("reason")))


def toggle_fixed_costs(fixed_costs: DataFrame, requests: DataFrame) -> TableRun:
    """Flips ``active`` once per accepted toggle: an odd count flips it, an even count keeps it."""
    checked = _known(command_requests(requests, "toggle_fixed_cost", need_object=False), fixed_costs)
    counts = checked.filter(F.col("reason").isNull()).groupBy(F.col("target_id").alias("id")).agg(
        F.count(F.lit(1)).alias("toggles")
    )
    flip = F.coalesce(F.col("toggles") % 2 == 1, F.lit(False))
    table = with_values(
        fixed_costs.join(counts, "id", "left"),
        fixed_costs.columns,
        {"active": F.when(flip, ~F.col("active")).otherwise(F.col("active"))},
        "toggles",
    )
    return TableRun(table=table, rejects=refusals(checked, F.col("reason")))



# DuckDB statements for the payment and toggle commands, over views named like the tables.
PAY_BILLS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, target_id FROM requests WHERE kind = 'pay_bill'),
w AS (SELECT target_id, arg_max(CAST(ts AS DATE), seq) AS day FROM r
      WHERE target_id IN (SELECT id FROM purchase_bills WHERE id IS NOT NULL) GROUP BY target_id)
SELECT b.id, b.paid OR w.target_id IS NOT NULL AS paid, w.day AS date_paid
FROM purchase_bills b LEFT JOIN w ON w.target_id = b.id
"""

TOGGLE_FIXED_COSTS_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id FROM requests WHERE kind = 'toggle_fixed_cost'),
c AS (SELECT target_id, COUNT(*) AS toggles FROM r WHERE target_id IN (SELECT id FROM fixed_costs WHERE id IS NOT NULL) GROUP BY target_id)
SELECT f.id, c.toggles, CASE WHEN c.toggles % 2 = 1 THEN NOT f.active ELSE f.active END AS active
FROM fixed_costs f JOIN c ON c.target_id = f.id
"""

# The stock ledger as a recursive fold in DuckDB: each step applies every item's next movement.
APPLY_STOCK_MOVEMENTS_SQL = """
WITH RECURSIVE
r AS (SELECT DISTINCT seq, target_id, payload FROM requests WHERE kind = 'adjust_stock'),
o AS (SELECT id, arg_max(qty, created_at) AS opening FROM inventory GROUP BY id),
c AS (
  SELECT r.seq, r.target_id AS item_id, o.opening,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS is_obj,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(ROUND(CAST(payload ->> '$.qty' AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) END AS qty,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.type') = 'VARCHAR' THEN payload ->> '$.type' END AS mtype
  FROM r LEFT JOIN o ON o.id = r.target_id),
k AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY seq) AS rn,
         CASE WHEN NOT is_obj OR qty IS NULL THEN 'bad_payload'
              WHEN mtype IS NULL OR mtype NOT IN ('add', 'remove', 'set') THEN 'bad_type' END AS pre
  FROM c WHERE opening IS NOT NULL),
fold(item_id, rn, seq, outcome, bal) AS (
  SELECT id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(opening AS DECIMAL(18,3)) FROM o
  UNION ALL
  SELECT k.item_id, k.rn, k.seq,
         CASE WHEN k.pre IS NOT NULL THEN k.pre
              WHEN k.mtype = 'remove' AND fold.bal < k.qty THEN 'insufficient' ELSE 'applied' END,
         CAST(CASE WHEN k.pre IS NOT NULL THEN fold.bal
                   WHEN k.mtype = 'add' THEN fold.bal + k.qty
                   WHEN k.mtype = 'remove' AND fold.bal >= k.qty THEN fold.bal - k.qty
                   WHEN k.mtype = 'remove' THEN fold.bal
                   ELSE k.qty END AS DECIMAL(18,3))
  FROM fold JOIN k ON k.item_id = fold.item_id AND k.rn = fold.rn + 1)
SELECT seq, item_id, outcome, bal AS qty_after FROM fold WHERE rn > 0
UNION ALL
SELECT seq, item_id, 'not_found', CAST(NULL AS DECIMAL(18,3)) FROM c WHERE opening IS NULL
"""

STOCK_BALANCE_HISTORY_SQL = (
    "WITH m AS ("
    + APPLY_STOCK_MOVEMENTS_SQL
    + "), d AS (SELECT DISTINCT seq, ts FROM requests WHERE kind = 'adjust_stock')"
    " SELECT m.item_id, CAST(d.ts AS DATE) AS day, COUNT(*) AS movements,"
    " COUNT(*) FILTER (WHERE m.outcome = 'applied') AS applied, arg_max(m.qty_after, m.seq) AS qty_close"
    " FROM m JOIN d ON d.seq = m.seq WHERE m.qty_after IS NOT NULL GROUP BY 1, 2"
)

# Recurring-cost payments folded one at a time (DuckDB clamps month steps like add_months).
PAY_FIXED_COSTS_SQL = """
WITH RECURSIVE
r AS (SELECT DISTINCT seq, ts, target_id FROM requests WHERE kind = 'pay_fixed_cost'),
k AS (SELECT r.target_id AS id, CAST(r.ts AS DATE) AS day, row_number() OVER (PARTITION BY r.target_id ORDER BY r.seq) AS rn
      FROM r WHERE r.target_id IN (SELECT id FROM fixed_costs WHERE id IS NOT NULL)),
fold(id, rn, frequency, paid, last_paid_date, active, next_due_date) AS (
  SELECT id, CAST(0 AS BIGINT), frequency, paid, last_paid_date, active, next_due_date FROM fixed_costs
  WHERE id IN (SELECT id FROM k)
  UNION ALL
  SELECT f.id, k.rn, f.frequency, true, k.day,
         CASE WHEN f.frequency = 'one-time' THEN false ELSE f.active END,
         CASE WHEN f.frequency = 'one-time' THEN CAST(NULL AS DATE)
              WHEN f.frequency = 'weekly' THEN CAST(coalesce(f.next_due_date, k.day) + INTERVAL 7 DAY AS DATE)
              WHEN f.frequency = 'monthly' THEN CAST(coalesce(f.next_due_date, k.day) + INTERVAL 1 MONTH AS DATE)
              WHEN f.frequency = 'quarterly' THEN CAST(coalesce(f.next_due_date, k.day) + INTERVAL 3 MONTH AS DATE)
              WHEN f.frequency = 'yearly' THEN CAST(coalesce(f.next_due_date, k.day) + INTERVAL 12 MONTH AS DATE)
              ELSE f.next_due_date END
  FROM fold f JOIN k ON k.id = f.id AND k.rn = f.rn + 1)
SELECT id, paid, last_paid_date, active, next_due_date FROM fold
WHERE rn > 0 AND rn = (SELECT max(rn) FROM k WHERE k.id = fold.id)
"""

# Bill receipts in DuckDB: lines from the JSON items, matched like match_bill_items, ambiguous bills refused.
RECEIVE_BILLS_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id, payload FROM requests WHERE kind = 'receive_bill'),
o AS (
  SELECT * FROM r
  WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false)
    AND json_type(payload, '$.bill_date') = 'VARCHAR'
    AND TRY_STRPTIME(payload ->> '$.bill_date', '%Y-%m-%d') IS NOT NULL
    AND (coalesce(json_type(payload, '$.items'), 'NULL') = 'NULL'
         OR (json_type(payload, '$.items') = 'ARRAY'
             AND NOT list_contains(list_transform(range(CAST(json_array_length(payload, '$.items') AS BIGINT)),
                                                  lambda i: json_type(payload, '$.items[' || i || ']') = 'OBJECT'), false)))),
l AS (
  SELECT seq, e ->> '$.part_no' AS part_no, e ->> '$.part_name' AS part_name,
         CAST(ROUND(CAST(e ->> '$.qty' AS DECIMAL(38,10)), 3) AS DECIMAL(10,3)) AS qty
  FROM (SELECT seq, json_extract(payload, '$.items[' || i || ']') AS e
        FROM (SELECT seq, payload, unnest(range(CAST(json_array_length(payload, '$.items') AS BIGINT))) AS i
              FROM o WHERE json_type(payload, '$.items') = 'ARRAY'))),
p AS (SELECT lower(part_no) AS k, COUNT(*) AS n, min(id) AS item FROM inventory WHERE part_no IS NOT NULL AND part_no <> '' GROUP BY 1),
nm AS (SELECT lower(name) AS k, COUNT(*) AS n, min(id) AS item FROM inventory WHERE name IS NOT NULL AND name <> '' GROUP BY 1),
m AS (
  SELECT l.seq, l.qty, COALESCE(p.n, 0) AS pn, p.item AS pitem, COALESCE(nm.n, 0) AS nn, nm.item AS nitem
  FROM l LEFT JOIN p ON p.k = CASE WHEN l.part_no IS NOT NULL AND l.part_no <> '' THEN lower(l.part_no) END
         LEFT JOIN nm ON nm.k = CASE WHEN l.part_name IS NOT NULL AND l.part_name <> '' THEN lower(l.part_name) END),
amb AS (SELECT DISTINCT seq FROM m WHERE pn > 1 OR (pn = 0 AND nn > 1)),
got AS (
  SELECT CASE WHEN pn = 1 THEN pitem ELSE nitem END AS id, CAST(SUM(qty) AS DECIMAL(18,3)) AS qty_received
  FROM m WHERE seq NOT IN (SELECT seq FROM amb) AND (pn = 1 OR (pn = 0 AND nn = 1)) GROUP BY 1)
SELECT i.id, i.qty AS qty_before, got.qty_received, CAST(i.qty + got.qty_received AS DECIMAL(18,3)) AS qty_after
FROM inventory i JOIN got ON got.id = i.id
"""
