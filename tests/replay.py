"""Sequential, one-request-at-a-time replays of the request log in plain Python.

They state the rules the Spark operators implement set-wise, and serve as brute-force checks.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

TERMINAL = {"completed", "invoiced", "delivered"}
STATUSES = {"pending", "inprogress", "waitingparts", "qc", "ready"} | TERMINAL


def distinct(requests: pd.DataFrame, kind: str) -> pd.DataFrame:
    return requests[requests.kind == kind].drop_duplicates("seq").sort_values("seq")


def payload(text):
    try:
        p = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return p if isinstance(p, dict) else None


def number(v, places: str):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return Decimal(str(v)).quantize(Decimal(places), rounding=ROUND_HALF_UP)


def stock_movements(requests: pd.DataFrame, inventory: pd.DataFrame) -> dict:
    balance = {}
    for r in inventory.itertuples():
        balance.setdefault(r.id, Decimal(r.qty))
    out = {}
    for r in distinct(requests, "adjust_stock").itertuples():
        if r.target_id not in balance:
            out[r.seq] = ("not_found", None)
            continue
        p = payload(r.payload)
        qty = number(p.get("qty"), "0.001") if p is not None else None
        b = balance[r.target_id]
        if p is None or qty is None:
            out[r.seq] = ("bad_payload", b)
            continue
        kind = p.get("type")
        if kind == "add":
            b, o = b + qty, "applied"
        elif kind == "remove":
            b, o = (b - qty, "applied") if b >= qty else (b, "insufficient")
        elif kind == "set":
            b, o = qty, "applied"
        else:
            o = "bad_type"
        balance[r.target_id] = b
        out[r.seq] = (o, b)
    return out


def add_months(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + d.month - 1 + months
    y, m = divmod(total, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def pay_fixed_costs(requests: pd.DataFrame, fixed_costs: pd.DataFrame) -> dict:
    costs = {r.id: dict(r._asdict()) for r in fixed_costs.itertuples()}
    touched = {}
    for r in distinct(requests, "pay_fixed_cost").itertuples():
        c = costs.get(r.target_id)
        if c is None:
            continue
        today = r.ts.date()
        c["paid"], c["last_paid_date"] = True, today
        if c["frequency"] == "one-time":
            c["active"], c["next_due_date"] = False, None
        else:
            step = {"weekly": None, "monthly": 1, "quarterly": 3, "yearly": 12}.get(c["frequency"], "none")
            if step != "none":
                base = c["next_due_date"] if c["next_due_date"] is not None and c["next_due_date"] == c["next_due_date"] else today
                c["next_due_date"] = base + dt.timedelta(days=7) if step is None else add_months(base, step)
        touched[r.target_id] = (True, c["last_paid_date"], bool(c["active"]), c["next_due_date"])
    return touched


def pay_invoices(requests: pd.DataFrame, invoices: pd.DataFrame) -> dict:
    known = set(invoices.id)
    out = {}
    for r in distinct(requests, "pay_invoice").itertuples():
        p = payload(r.payload)
        if r.target_id in known and p is not None:
            m = p.get("payment_method")
            out[r.target_id] = (True, None if m is None else str(m), r.ts.date())
    return out


def toggles(requests: pd.DataFrame, fixed_costs: pd.DataFrame) -> dict:
    active = {r.id: bool(r.active) for r in fixed_costs.itertuples()}
    counts = {}
    for r in distinct(requests, "toggle_fixed_cost").itertuples():
        if r.target_id in active:
            active[r.target_id] = not active[r.target_id]
            counts[r.target_id] = counts.get(r.target_id, 0) + 1
    return {k: (n, active[k]) for k, n in counts.items()}


def void_invoices(requests: pd.DataFrame, invoices: pd.DataFrame) -> dict:
    stored = dict(zip(invoices.id, invoices.job_id))
    out = {}
    for r in distinct(requests, "void_invoice").itertuples():
        if r.target_id in stored:
            out[r.seq] = (r.target_id, stored.pop(r.target_id), "voided")
        else:
            out[r.seq] = (r.target_id, None, "not_found")
    return out


HEADER_FIELDS = ("status", "priority", "department", "staff_id", "date_out", "notes", "diagnosis", "discount")


def header_change(p: dict | None, staff_ids: set) -> dict | None:
    """The fields that a job update sets, or None if it is refused."""
    if p is None:
        return None
    ok = True
    new = {}
    for f in HEADER_FIELDS:
        if f not in p:
            continue
        v = p[f]
        if v is None:
            if f in ("status", "priority", "discount"):
                ok = False
            new[f] = None
        elif f == "discount":
            d = number(v, "0.01")
            ok &= d is not None
            new[f] = d
        elif f == "date_out":
            try:
                new[f] = dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 else None
            except ValueError:
                new[f] = None
            ok &= new[f] is not None
        elif not isinstance(v, str):
            ok = False
        else:
            new[f] = v
    for key in ("services", "parts"):
        lst = p.get(key)
        if lst is not None and not isinstance(lst, list):
            ok = False
    ok &= new.get("status", "pending") in STATUSES
    ok &= new.get("priority", "normal") in ("normal", "urgent")
    ok &= new.get("staff_id") is None or new["staff_id"] in staff_ids
    return new if ok else None


def job_updates(requests: pd.DataFrame, jobs: pd.DataFrame, staff: pd.DataFrame) -> dict:
    state = {r.id: {f: getattr(r, f) for f in HEADER_FIELDS} | {"completed_at": r.completed_at} for r in jobs.itertuples()}
    staff_ids = set(staff.id)
    for r in distinct(requests, "update_job").itertuples():
        job, new = state.get(r.target_id), header_change(payload(r.payload), staff_ids)
        if job is None or new is None:
            continue
        if new.get("status") in TERMINAL and (job["completed_at"] is None or job["completed_at"] != job["completed_at"]):
            job["completed_at"] = r.ts.date()
        job.update(new)
    return state


def status_periods(requests: pd.DataFrame, jobs: pd.DataFrame, staff: pd.DataFrame, invoices: pd.DataFrame) -> dict:
    """job id -> [(status, seq of the request that began it)], with updates, invoicing and voids in one order."""
    periods = {r.id: [(r.status, None)] for r in jobs.itertuples()}
    live, staff_ids = dict(zip(invoices.id, invoices.job_id)), set(staff.id)
    for r in requests.drop_duplicates("seq").sort_values("seq").itertuples():
        job, status, p = r.target_id, None, payload(r.payload)
        if r.kind == "void_invoice" and r.target_id in live:
            job, status = live.pop(r.target_id), "completed"
        elif r.kind == "update_job":
            status = (header_change(p, staff_ids) or {}).get("status")
        elif r.kind == "invoice_job" and p is not None and job in periods and job not in live.values():
            day = p.get("date_issued")
            try:
                valid = day is None or bool(dt.datetime.strptime(day, "%Y-%m-%d"))
            except (TypeError, ValueError):
                valid = False
            if valid:
                live[f"new {r.seq}"], status = job, "invoiced"
        if status and job in periods and periods[job][-1][0] != status:
            periods[job].append((status, r.seq))
    return periods


def deletes(requests: pd.DataFrame, tables: dict[str, pd.DataFrame]) -> dict:
    """Delete requests one at a time with cascade, restrict and set-null rules."""
    rows = {name: set(df.id) for name, df in tables.items()}
    refs = {
        "customers": [("vehicles", "customer_id"), ("jobs", "customer_id"), ("invoices", "customer_id")],
        "vehicles": [("jobs", "vehicle_id"), ("invoices", "vehicle_id")],
        "jobs": [("invoices", "job_id")],
    }
    index = {
        (child, col): tables[child][["id", col]].dropna().itertuples(index=False, name=None)
        for parent in refs for child, col in refs[parent]
    }
    index = {k: list(v) for k, v in index.items()}
    deletable = {"estimates", "purchase_bills", "expenses", "inventory", "fixed_costs", "jobs", "staff", "vehicles", "customers"}
    out = {}
    for r in distinct(requests, "delete_record").itertuples():
        p = payload(r.payload)
        table = p.get("table") if p is not None else None
        if p is None:
            out[r.seq] = "bad_payload"
        elif table not in deletable:
            out[r.seq] = "unsupported_table"
        elif table not in rows or r.target_id not in rows[table]:
            out[r.seq] = "not_found"
        elif any(
            parent_id == r.target_id and child_id in rows[child]
            for child, col in refs.get(table, [])
            for child_id, parent_id in index[(child, col)]
        ):
            out[r.seq] = "blocked"
        else:
            rows[table].discard(r.target_id)
            out[r.seq] = "deleted"
    return out


def document_lines(requests: pd.DataFrame) -> set:
    """(doc_id, doc_kind, line_kind, position, description, department, part_no, qty, rate) of every line."""
    out = set()
    kinds = {"create_estimate": "estimate", "receive_bill": "bill"}
    for kind, doc_kind in kinds.items():
        for r in distinct(requests, kind).itertuples():
            p = payload(r.payload)
            if p is None:
                continue
            for key, line_kind in (("services", "service"), ("parts", "part"), ("items", "item")):
                lst = p.get(key)
                if not isinstance(lst, list):
                    continue
                for pos, x in enumerate(lst):
                    if not isinstance(x, dict):
                        continue
                    desc = x.get("part_name") if key == "items" else x.get("description")
                    rate = number(x.get("cost_price") if key == "items" else x.get("rate"), "0.01")
                    qty = None if key == "services" else number(x.get("qty"), "0.001")
                    dept = x.get("department") if key == "services" else None
                    part_no = None if key == "services" else x.get("part_no")
                    out.add((r.target_id, doc_kind, line_kind, pos, desc, dept, part_no, qty, rate))
    return out


def estimate_totals(requests: pd.DataFrame, customers, vehicles, staff) -> dict:
    """id -> [(est_num, subtotal, tax, grand)] for accepted create_estimate documents, in seq order."""
    from decimal import ROUND_HALF_EVEN

    cust, veh, st = set(customers.id), set(vehicles.id), set(staff.id)
    out, n, seen = {}, 0, set()
    for r in distinct(requests, "create_estimate").itertuples():
        p = payload(r.payload)
        if p is None:
            continue
        try:
            issued = dt.date.fromisoformat(p.get("date_issued")) if isinstance(p.get("date_issued"), str) else None
        except ValueError:
            issued = None
        staff_id = p.get("staff_id") or None
        if issued is None or p.get("customer_id") not in cust or p.get("vehicle_id") not in veh:
            continue
        if staff_id is not None and staff_id not in st:
            continue
        target = r.target_id if isinstance(r.target_id, str) else None
        if target is None or target in seen:
            continue
        seen.add(target)
        n += 1
        raw = sum((number(s["rate"], "0.01") for s in p.get("services") or []), Decimal(0))
        raw += sum((number(x["qty"], "0.001") * number(x["rate"], "0.01") for x in p.get("parts") or []), Decimal(0))
        raw -= number(p.get("discount") or 0, "0.01")
        raw = max(raw, Decimal(0))
        sub = raw.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        tax = (raw * Decimal("0.05")).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        out.setdefault(target, []).append((f"EST-{n:05d}", sub, tax, sub + tax))
    return out


def receipts(requests: pd.DataFrame, inventory: pd.DataFrame) -> dict:
    """item id -> quantity received on accepted bills (a bill with an ambiguous line is refused)."""
    by_part, by_name = {}, {}
    for r in inventory.itertuples():
        if isinstance(r.part_no, str) and r.part_no != "":
            by_part.setdefault(r.part_no.lower(), []).append(r.id)
        if isinstance(r.name, str) and r.name != "":
            by_name.setdefault(r.name.lower(), []).append(r.id)
    out: dict = {}
    for r in distinct(requests, "receive_bill").itertuples():
        p = payload(r.payload)
        if p is None or not isinstance(p.get("bill_date"), str):
            continue
        try:
            dt.date.fromisoformat(p["bill_date"])
        except ValueError:
            continue
        items = p.get("items") or []
        if not isinstance(items, list):
            continue
        matched, ambiguous = [], False
        for x in items:
            if not isinstance(x, dict):
                continue
            part_no, name = x.get("part_no"), x.get("part_name")
            cands = by_part.get(part_no.lower(), []) if isinstance(part_no, str) and part_no else []
            if not cands:
                cands = by_name.get(name.lower(), []) if isinstance(name, str) and name else []
            if len(cands) > 1:
                ambiguous = True
            elif len(cands) == 1:
                matched.append((cands[0], number(x.get("qty"), "0.001")))
        if not ambiguous:
            for item, qty in matched:
                out[item] = out.get(item, Decimal(0)) + qty
    return out


def conversions(requests: pd.DataFrame, created: dict[int, str]) -> tuple[dict, dict]:
    """seq -> (estimate id, discount, service lines, part lines) of accepted conversions, and every estimate's last status.

    ``created`` maps the seq of each accepted create request to its estimate's id.
    """
    state, out = {}, {}
    kinds = ("create_estimate", "revise_estimate", "convert_estimate")
    for r in requests[requests.kind.isin(kinds)].drop_duplicates("seq").sort_values("seq").itertuples():
        p = payload(r.payload)
        if r.kind == "create_estimate" and r.seq in created:
            state[r.target_id] = {
                "status": "draft", "discount": number(p.get("discount") or 0, "0.01"),
                "services": len(p.get("services") or []), "parts": len(p.get("parts") or []),
            }
        elif r.kind == "revise_estimate" and r.target_id in state and p is not None:
            now = state[r.target_id]
            now["status"] = p.get("status", now["status"])
            if "discount" in p:
                now["discount"] = number(p["discount"], "0.01")
            now.update({k: len(p[k]) for k in ("services", "parts") if p.get(k) is not None})
        elif r.kind == "convert_estimate" and r.target_id in state:
            now = state[r.target_id]
            if now["status"] != "converted":
                out[r.seq] = (r.target_id, now["discount"], now["services"], now["parts"])
            now["status"] = "converted"
    return out, {k: v["status"] for k, v in state.items()}
