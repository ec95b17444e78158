"""Row-at-a-time models of the change jobs, used as the brute-force reference in tests.

Each model walks the distinct posts of its command in seq order and mutates
plain Python structures, exactly as the job's rules read.
"""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal

EMP = ("branchEmployee", "warehouseEmployee")
MGR = ("branchManager", "warehouseManager")


def distinct_posts(commands: list[dict], *names: str) -> list[dict]:
    seen, out = set(), []
    for c in sorted(commands, key=lambda r: r["seq"]):
        if c["command"] in names and c["seq"] not in seen:
            seen.add(c["seq"])
            out.append(c)
    return out


def strip(s):
    return None if s is None else s.strip()


def int_text(s):
    """Value of an optionally signed run of decimal digits of any script, else None."""
    if s is None:
        return None
    t = s.strip()
    m = re.fullmatch(r"([+-]?)(\d+)", t)
    if not m:
        return None
    v = int("".join(str(unicodedata.digit(ch)) for ch in m.group(2)))
    return -v if m.group(1) == "-" else v


def int32_text(s):
    v = int_text(s)
    return v if v is not None and -2**31 <= v < 2**31 else None


def phone_ok(s):
    return s is None or re.fullmatch(r"[0-9]{1,10}", s.strip()) is not None


def register_customers(persons: list[dict], commands: list[dict]):
    persons = [dict(p) for p in persons]
    out = {}
    for c in distinct_posts(commands, "register_customer"):
        name, phone, addr = c["person_name"], c["phone_num"], c["address"]
        reason = None
        if name is None or name.strip() == "" or len(name) > 16:
            reason = "Invalid name"
        elif phone is not None and not re.fullmatch(r"[0-9]{1,10}", phone.strip()):
            reason = "Invalid phone"
        elif addr is not None and len(addr) > 32:
            reason = "Invalid address"
        elif c["customer_id"] is not None and any(p["customer_id"] == c["customer_id"] for p in persons):
            reason = "Customer id taken"
        if reason:
            out[c["seq"]] = (False, reason, None, None)
            continue
        pid = max([p["person_id"] for p in persons if p["person_id"] is not None], default=0) + 1
        cid = c["customer_id"]
        if cid is None:
            cid = max([p["customer_id"] for p in persons if p["customer_id"] is not None], default=0) + 1
        persons.append({"person_id": pid, "person_name": name,
                        "phone_num": None if phone is None else Decimal(int(phone.strip())),
                        "address": addr, "customer_id": cid})
        out[c["seq"]] = (True, None, pid, cid)
    return persons, out


def remove_employees(staff, persons, notifications, requests, commands, branch_side: bool):
    staff = [dict(s) for s in staff]
    persons = [dict(p) for p in persons]
    notifications = list(notifications)
    requests = list(requests)
    out = {}
    cmd = "remove_branch_employee" if branch_side else "remove_warehouse_employee"
    for c in distinct_posts(commands, cmd):
        eid = c["employee_id"]
        row = next((s for s in staff if s["staff_id"] == eid), None)
        if branch_side and row is not None and row["category"] in EMP and row["person_id"] is not None and any(
                s["person_id"] == row["person_id"] and s["category"] in MGR for s in staff):
            out[c["seq"]] = (False, "a person cant be employee and manager at the same time", False)
            continue
        notifications = [n for n in notifications if n["employee_id"] != eid or eid is None]
        requests = [r for r in requests if r["employee_id"] != eid or eid is None]
        deleted = False
        if row is not None and (branch_side or row["category"] in EMP):
            staff.remove(row)
            pid = row["person_id"]
            person = next((p for p in persons if p["person_id"] == pid), None)
            if (pid is not None and person is not None and person["customer_id"] is None
                    and not any(s["person_id"] == pid for s in staff)):
                persons = [p for p in persons if p["person_id"] != pid]
                deleted = True
        out[c["seq"]] = (True, None, deleted)
    return staff, persons, notifications, requests, out


PAYMENT = ("CASH/ONARRIVAL", "PAYPAL", "VISA", "DEBITCARD")


def sales(tables: dict, commands: list[dict], names: tuple[str, ...]):
    """Sale-family posts one at a time. tables: branch, cart, person, product, sales_invoice rows."""
    stock = {}
    for b in tables["branch"]:
        for e in b["stock"] or []:
            key = (b["branch_id"], e["product_id"])
            q = e["available_quantity"] or 0
            stock[key] = max(stock.get(key, q), q)
    carts = {}
    for c in tables["cart"]:
        lk = str(c["customer_id"]) if c["customer_id"] is not None else f"cart:{c['cart_id']}"
        carts[(lk, c["branch_id"])] = {"cart_id": c["cart_id"], "customer_id": c["customer_id"],
                                       "creation_time": c["creation_time"],
                                       "lines": {l["product_id"]: l["quantity"] for l in c["lines"] or []}}
    customers = {p["customer_id"] for p in tables["person"] if p["customer_id"] is not None}
    products = {p["product_id"]: p for p in tables["product"]}
    counter = {k: v["available_quantity"] for k, v in products.items()}
    touched_counter = set()
    inv_ids = {i["invoice_id"] for i in tables["sales_invoice"]}
    per_cb = {}
    for i in tables["sales_invoice"]:
        per_cb[(i["customer_id"], i["branch_id"])] = per_cb.get((i["customer_id"], i["branch_id"]), 0) + 1
    next_cart = max([c["cart_id"] for c in tables["cart"]], default=0)
    new_invoices, new_lines, out = [], [], {}
    for c in distinct_posts(commands, *names):
        cmd, seq = c["command"], c["seq"]
        cust = c["customer_id"]
        lk = str(cust) if cust is not None else f"post:{seq}"
        b = 1 if cmd in ("edit_cart", "checkout_unreserved") else c["branch_id"]
        prod = c["product_id"]
        if cmd == "add_to_cart":
            q = int_text(c["quantity"])
            if q is None:
                out[seq] = (False, "Quantity must be a number", None); continue
            if q <= 0:
                out[seq] = (False, "Quantity must be greater than zero", None); continue
            if (b, prod) not in stock or b is None or prod is None:
                out[seq] = (False, "Product not found", None); continue
            have = stock[(b, prod)]
            if q > have:
                out[seq] = (False, f"Only {have} available", None); continue
            if cust not in customers:
                out[seq] = (False, "Unknown customer", None); continue
            stock[(b, prod)] = have - q
            cart = carts.get((lk, b))
            if cart is None:
                next_cart += 1
                cart = carts[(lk, b)] = {"cart_id": next_cart, "customer_id": cust, "creation_time": c["ts"], "lines": {}}
            cart["lines"][prod] = cart["lines"].get(prod, 0) + q
            out[seq] = (True, None, cart["cart_id"])
        elif cmd == "remove_from_cart":
            cart = carts.get((lk, b)) if cust is not None else None
            if cart is not None and prod in cart["lines"]:
                q = cart["lines"].pop(prod)
                if (b, prod) in stock:
                    stock[(b, prod)] += q
                out[seq] = (True, None, q)
            else:
                out[seq] = (False, "Not in cart", 0)
        elif cmd == "checkout":
            pm = (c["payment_method"] or "").strip().upper()
            if pm not in PAYMENT:
                out[seq] = (False, "Invalid payment method", None, None); continue
            cart = carts.get((lk, b)) if cust is not None else None
            if cart is None or not cart["lines"]:
                out[seq] = (False, "Cart is empty", None, None); continue
            total = sum((products[p]["price"] or 0) * q if p in products else 0 for p, q in cart["lines"].items())
            n = per_cb.get((cust, b), 0) + 1
            while f"{cust}-{n:04d}" in inv_ids:
                n += 1
            iid = f"{cust}-{n:04d}"
            inv_ids.add(iid)
            per_cb[(cust, b)] = per_cb.get((cust, b), 0) + 1
            new_invoices.append((iid, cust, b, c["ts"], Decimal(total).quantize(Decimal("0.01")), pm))
            new_lines += [(iid, p, q) for p, q in cart["lines"].items()]
            del carts[(lk, b)]
            out[seq] = (True, None, iid, Decimal(total).quantize(Decimal("0.01")))
        elif cmd == "edit_cart":
            act = c["action"]
            if act not in ("add", "remove"):
                out[seq] = (False, "Unknown action"); continue
            if act == "add":
                q = int32_text(c["quantity"])
                if q is None:
                    out[seq] = (False, "Quantity must be a number"); continue
                if prod not in products:
                    out[seq] = (False, "Product not found"); continue
                cart = carts.get((lk, b))
                if cart is None:
                    next_cart += 1
                    cart = carts[(lk, b)] = {"cart_id": next_cart, "customer_id": cust, "creation_time": c["ts"], "lines": {}}
                cart["lines"][prod] = cart["lines"].get(prod, 0) + q
            else:
                cart = carts.get((lk, b)) if cust is not None else None
                if cart is not None:
                    cart["lines"].pop(prod, None)
            out[seq] = (True, None)
        elif cmd == "checkout_unreserved":
            cart = carts.get((lk, b)) if cust is not None else None
            if cart is None:
                out[seq] = (False, "No cart", None); continue
            iid = f"L{seq}"
            new_invoices.append((iid, cust, 1, c["ts"], None, "CASH/ONARRIVAL"))
            for p, q in cart["lines"].items():
                new_lines.append((iid, p, q))
                if p in counter:
                    counter[p] = (counter[p] or 0) - q
                    touched_counter.add(p)
            cart["lines"] = {}
            out[seq] = (True, None, iid)
    final_carts = sorted((v["cart_id"], v["customer_id"], k[1], v["creation_time"],
                          tuple(sorted(v["lines"].items()))) for k, v in carts.items())
    return {"outcomes": out, "stock": stock, "carts": final_carts, "new_invoices": new_invoices,
            "new_lines": new_lines, "counter": {p: counter[p] for p in touched_counter}}


def replenishment(tables: dict, commands: list[dict], names: tuple[str, ...]):
    """Replenishment-family posts one at a time; returns outcomes, requests, stock and notifications."""
    reqs = {r["request_id"]: dict(r) for r in tables["order_request"]}
    staff = tables["staff"]
    products = {p["product_id"]: p for p in tables["product"]}
    suppliers = {s["supplier_id"] for s in tables["shop_supplier"]}
    wstock = {}
    for w in tables["warehouse"]:
        for e in w["stock"] or []:
            k = (w["warehouse_id"], e["product_id"])
            q = e["available_quantity"] or 0
            wstock[k] = max(wstock.get(k, q), q)
    bstock_credit = {}
    next_req = max([r["request_id"] for r in tables["order_request"]], default=0)
    po_nums = [int(r["purchase_order"]["order_id"][2:]) for r in tables["order_request"]
               if r["purchase_order"] and re.fullmatch(r"PO[0-9]+", r["purchase_order"]["order_id"] or "")]
    next_po = max(po_nums, default=0)
    out, touched = {}, set()
    notes_out = []

    def min_staff(cat, col, val):
        ids = [s["staff_id"] for s in staff if s["category"] == cat and s[col] == val and val is not None]
        return min(ids) if ids else None

    def pname(pid):
        p = products.get(pid)
        return (p["product_name"] if p and p["product_name"] is not None else pid)

    for c in distinct_posts(commands, *names):
        cmd, seq, ts = c["command"], c["seq"], c["ts"]
        note = c["notes"]
        n = note or ""
        if cmd == "request_reorder":
            q = int32_text(c["quantity"])
            emp = next((s for s in staff if s["staff_id"] == c["employee_id"] and s["category"] in EMP
                        and s["branch_id"] is not None), None)
            whs = sorted(w["warehouse_id"] for w in tables["warehouse"]
                         if emp is not None and w["branch_id"] == emp["branch_id"])
            if q is None:
                out[seq] = (False, "Invalid quantity", None); continue
            if emp is None:
                out[seq] = (False, "Unknown employee", None); continue
            if c["product_id"] not in products:
                out[seq] = (False, "Product not found", None); continue
            if not whs:
                out[seq] = (False, "No warehouse assigned to this branch", None); continue
            next_req += 1
            bm = min_staff("branchManager", "branch_id", emp["branch_id"])
            reqs[next_req] = {"request_id": next_req, "product_id": c["product_id"], "branch_id": emp["branch_id"],
                              "warehouse_id": whs[0], "employee_id": c["employee_id"], "branch_manager_id": bm,
                              "warehouse_manager_id": None, "request_quantity": q, "request_date": ts,
                              "branch_manager_response_date": None, "warehouse_response_date": None,
                              "req_status": "PENDING_BRANCH_MANAGER", "rejection_reason": None, "notes": None,
                              "purchase_order": None}
            touched.add(next_req)
            if bm is not None:
                notes_out.append((None, bm, "request_pending_action",
                                  f"Request {next_req}: employee {c['employee_id']} wants {q} units of {pname(c['product_id'])}"))
            out[seq] = (True, None, next_req)
            continue
        r = reqs.get(c["request_id"])
        act = c["action"]
        if cmd in ("branch_decision", "transfer_decision") and act not in ("approve", "reject"):
            out[seq] = (False, "Unknown action", None); continue
        if cmd == "purchase_decision" and act not in ("purchase", "reject"):
            out[seq] = (False, "Unknown action", None); continue
        key = None if r is None else (r["warehouse_id"], r["product_id"])
        if cmd == "branch_decision":
            if r is None or r["req_status"] != "PENDING_BRANCH_MANAGER":
                out[seq] = (False, "Not pending", None); continue
            r["branch_manager_response_date"] = ts
            if act == "reject":
                r["req_status"] = "REJECTED"; r["rejection_reason"] = n; r["notes"] = n
                if r["employee_id"] is not None:
                    notes_out.append((r["employee_id"], None, "request_rejected",
                                      f"Request {r['request_id']}: turned down. {n}"))
            else:
                have = wstock.get(key, 0)
                if have >= r["request_quantity"]:
                    r["req_status"] = "PENDING_WAREHOUSE_EMPLOYEE"; r["notes"] = n
                    for s in sorted((s["staff_id"] for s in staff if s["category"] == "warehouseEmployee"
                                     and s["warehouse_id"] == r["warehouse_id"] and s["warehouse_id"] is not None)):
                        notes_out.append((s, None, "request_pending_action",
                                          f"Request {r['request_id']}: send {r['request_quantity']} units of {pname(r['product_id'])} to branch {r['branch_id']}"))
                else:
                    r["req_status"] = "PENDING_WAREHOUSE_MANAGER"
                    r["notes"] = f"Not Enough Product Amount In Warehouse ({have}/{r['request_quantity']}). {n}"
                    wm = min_staff("warehouseManager", "warehouse_id", r["warehouse_id"])
                    if wm is not None:
                        r["warehouse_manager_id"] = wm
                        notes_out.append((None, wm, "request_pending_action",
                                          f"Request {r['request_id']}: buy {pname(r['product_id'])}, {r['request_quantity']} units wanted and {have} in stock"))
            touched.add(r["request_id"])
            out[seq] = (True, None, r["req_status"])
        elif cmd == "transfer_decision":
            if r is None or r["req_status"] != "PENDING_WAREHOUSE_EMPLOYEE":
                out[seq] = (False, "Not pending", None); continue
            if act == "reject":
                r["req_status"] = "REJECTED"; r["warehouse_response_date"] = ts; r["rejection_reason"] = note
                if r["branch_manager_id"] is not None:
                    notes_out.append((None, r["branch_manager_id"], "request_rejected",
                                      f"Request {r['request_id']}: the warehouse sends no {pname(r['product_id'])}. {n}"))
            else:
                have = wstock.get(key, 0)
                if have < r["request_quantity"]:
                    out[seq] = (False, "Not enough stock", None); continue
                wstock[key] = have - r["request_quantity"]
                bk = (r["branch_id"], r["product_id"])
                bstock_credit[bk] = bstock_credit.get(bk, 0) + r["request_quantity"]
                r["req_status"] = "APPROVED"; r["warehouse_response_date"] = ts; r["notes"] = note
                msg = f"Request {r['request_id']}: {pname(r['product_id'])} is on the branch's shelf"
                if r["employee_id"] is not None:
                    notes_out.append((r["employee_id"], None, "request_approved", msg))
                if r["branch_manager_id"] is not None:
                    notes_out.append((None, r["branch_manager_id"], "request_approved", msg))
            touched.add(r["request_id"])
            out[seq] = (True, None, r["req_status"])
        elif cmd == "purchase_decision":
            if r is None or r["req_status"] != "PENDING_WAREHOUSE_MANAGER":
                out[seq] = (False, "Not pending", None); continue
            if act == "reject":
                r["req_status"] = "REJECTED"; r["warehouse_response_date"] = ts; r["rejection_reason"] = note
                msg = f"Request {r['request_id']}: turned down. {n}"
                if r["branch_manager_id"] is not None:
                    notes_out.append((None, r["branch_manager_id"], "request_rejected", msg))
                if r["employee_id"] is not None:
                    notes_out.append((r["employee_id"], None, "request_rejected", msg))
                touched.add(r["request_id"])
                out[seq] = (True, None, None)
                continue
            bought = int32_text(c["quantity"])
            price = (products.get(r["product_id"]) or {}).get("price") or Decimal(0)
            if c["supplier_id"] not in suppliers or bought is None or c["order_status"] not in ("DONE", "ON-WAY"):
                out[seq] = (False, "Invalid order", None); continue
            cost = (price * bought).quantize(Decimal("0.01"))
            next_po += 1
            oid = f"PO{next_po:04d}"
            if c["order_status"] == "DONE":
                wstock[key] = wstock.get(key, 0) + bought
                if wstock[key] >= r["request_quantity"]:
                    wstock[key] -= r["request_quantity"]
                    bk = (r["branch_id"], r["product_id"])
                    bstock_credit[bk] = bstock_credit.get(bk, 0) + r["request_quantity"]
            r["req_status"] = "APPROVED"; r["warehouse_response_date"] = ts
            r["purchase_order"] = {"order_id": oid, "supplier_id": c["supplier_id"], "order_date": ts.date(),
                                   "order_status": c["order_status"], "order_cost": cost if abs(cost) < 10**8 else None, "product_quantity": bought}
            r["notes"] = (r["notes"] or "") + f" | Purchase Order {oid} {c['order_status']} - Cost: ${cost}"
            msg = f"Request {r['request_id']}: {bought} units of {pname(r['product_id'])} bought for {cost} ({oid}, {c['order_status']})"
            if r["branch_manager_id"] is not None:
                notes_out.append((None, r["branch_manager_id"], "purchase_order_created", msg))
            if r["employee_id"] is not None:
                notes_out.append((r["employee_id"], None, "purchase_order_created", msg))
            touched.add(r["request_id"])
            out[seq] = (True, None, oid)
        elif cmd == "reject_request":
            if r is None or r["req_status"] in (None, "APPROVED", "REJECTED"):
                out[seq] = (False, "Not pending"); continue
            r["req_status"] = "REJECTED"; r["branch_manager_id"] = c["manager_id"]
            r["branch_manager_response_date"] = ts
            r["notes"] = (r["notes"] or "") + " | Manager note: " + n
            if r["employee_id"] is not None:
                notes_out.append((r["employee_id"], None, "request_rejected",
                                  f"Request {r['request_id']}: turned down. {n}"))
            touched.add(r["request_id"])
            out[seq] = (True, None)
    return {"outcomes": out, "requests": reqs, "wstock": wstock, "credits": bstock_credit,
            "touched": touched, "notifications": notes_out}
