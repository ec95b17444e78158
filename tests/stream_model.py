"""Row-at-a-time model of every command with shared state, the reference for whole-batch runs."""

from __future__ import annotations

import re
from decimal import Decimal

from model import EMP, MGR, PAYMENT, distinct_posts, int32_text, int_text


class ShopModel:
    def __init__(self, t: dict):
        self.person = {p["person_id"]: dict(p) for p in t["person"]}
        self.staff = {s["staff_id"]: dict(s) for s in t["staff"]}
        self.products = {p["product_id"]: dict(p) for p in t["product"]}
        self.suppliers = {s["supplier_id"] for s in t["shop_supplier"]}
        self.warehouses = {w["warehouse_id"]: w for w in t["warehouse"]}
        self.branches = {b["branch_id"] for b in t["branch"]}
        self.stock = {}
        for b in t["branch"]:
            for e in b["stock"] or []:
                k = (b["branch_id"], e["product_id"])
                self.stock[k] = max(self.stock.get(k, e["available_quantity"] or 0), e["available_quantity"] or 0)
        self.wstock = {}
        for w in t["warehouse"]:
            for e in w["stock"] or []:
                k = (w["warehouse_id"], e["product_id"])
                self.wstock[k] = max(self.wstock.get(k, e["available_quantity"] or 0), e["available_quantity"] or 0)
        self.carts = {}
        for c in t["cart"]:
            lk = str(c["customer_id"]) if c["customer_id"] is not None else f"cart:{c['cart_id']}"
            self.carts[(lk, c["branch_id"])] = {"cart_id": c["cart_id"], "customer_id": c["customer_id"],
                                                "lines": {l["product_id"]: l["quantity"] for l in c["lines"] or []}}
        self.next_cart = max([c["cart_id"] for c in t["cart"]], default=0)
        self.inv_ids = {i["invoice_id"] for i in t["sales_invoice"]}
        self.per_cb = {}
        for i in t["sales_invoice"]:
            k = (i["customer_id"], i["branch_id"])
            self.per_cb[k] = self.per_cb.get(k, 0) + 1
        self.reqs = {r["request_id"]: dict(r) for r in t["order_request"]}
        self.notes = {n["notification_id"]: dict(n) for n in t["notification"]}
        pos = [int(r["purchase_order"]["order_id"][2:]) for r in t["order_request"]
               if r["purchase_order"] and re.fullmatch(r"PO[0-9]+", r["purchase_order"]["order_id"] or "")]
        self.next_po = max(pos, default=0)
        self.next_note = max(self.notes, default=0)
        self.next_req = max(self.reqs, default=0)
        self.out = {}

    # helpers
    def customers(self):
        return {p["customer_id"] for p in self.person.values() if p["customer_id"] is not None}

    def min_staff(self, cat, col, val):
        ids = [s["staff_id"] for s in self.staff.values() if s["category"] == cat and val is not None and s[col] == val]
        return min(ids) if ids else None

    def pname(self, pid):
        p = self.products.get(pid)
        return p["product_name"] if p and p["product_name"] is not None else pid

    def notify(self, emp, mgr, ntype, msg, rid, ts):
        if emp is None and mgr is None:
            return
        self.next_note += 1
        self.notes[self.next_note] = {"notification_id": self.next_note, "employee_id": emp, "manager_id": mgr,
                                      "notification_type": ntype, "message": msg, "related_id": str(rid),
                                      "is_read": False, "created_date": ts}

    def run(self, commands):
        for c in distinct_posts(commands, *{c["command"] for c in commands}):
            handler = getattr(self, "do_" + c["command"], None)
            self.out[c["seq"]] = (c["command"],) + (handler(c) if handler else (False, "Unknown command"))
        return self.out

    # people
    def do_register_customer(self, c):
        name, phone, addr = c["person_name"], c["phone_num"], c["address"]
        if name is None or name.strip() == "" or len(name) > 16:
            return False, "Invalid name"
        if phone is not None and not re.fullmatch(r"[0-9]{1,10}", phone.strip()):
            return False, "Invalid phone"
        if addr is not None and len(addr) > 32:
            return False, "Invalid address"
        if c["customer_id"] is not None and c["customer_id"] in self.customers():
            return False, "Customer id taken"
        pid = max(self.person, default=0) + 1
        cid = c["customer_id"] if c["customer_id"] is not None else max(self.customers(), default=0) + 1
        self.person[pid] = {"person_id": pid, "person_name": name, "customer_id": cid, "address": addr,
                            "phone_num": None if phone is None else Decimal(int(phone.strip()))}
        return True, None

    def do_hire_employee(self, c):
        cat = c["category"]
        if cat not in EMP:
            return False, "Invalid category"
        sal = int32_text(c["salary"])
        if sal is None:
            return False, "Invalid salary"
        site_ok = (c["branch_id"] in self.branches) if cat == "branchEmployee" else (c["warehouse_id"] in self.warehouses)
        if not site_ok:
            return False, "Unknown site"
        if c["person_id"] is None:
            return False, "Missing person"
        if (c["person_name"] is not None and len(c["person_name"]) > 16) or (
                c["phone_num"] is not None and not re.fullmatch(r"[0-9]{1,10}", c["phone_num"].strip())):
            return False, "Invalid person data"
        old = self.person.get(c["person_id"], {})
        self.person[c["person_id"]] = {"person_id": c["person_id"], "person_name": c["person_name"],
                                       "phone_num": None if c["phone_num"] is None else Decimal(int(c["phone_num"].strip())),
                                       "address": c["address"], "customer_id": old.get("customer_id")}
        sid = max(self.staff, default=0) + 1
        self.staff[sid] = {"staff_id": sid, "person_id": c["person_id"], "category": cat, "salary": sal,
                           "branch_id": c["branch_id"] if cat == "branchEmployee" else None,
                           "warehouse_id": c["warehouse_id"] if cat == "warehouseEmployee" else None}
        return True, None

    def do_update_salary(self, c):
        sal = int32_text(c["salary"])
        if sal is None:
            return False, "Invalid salary"
        row = self.staff.get(c["employee_id"])
        if row is None or row["category"] not in EMP:
            return False, "Unknown employee"
        row["salary"] = sal
        return True, None

    def _remove(self, c, branch_side):
        eid = c["employee_id"]
        row = self.staff.get(eid)
        if branch_side and row is not None and row["category"] in EMP and row["person_id"] is not None and any(
                s["person_id"] == row["person_id"] and s["category"] in MGR for s in self.staff.values()):
            return False, "a person cant be employee and manager at the same time"
        if eid is not None:
            self.notes = {k: n for k, n in self.notes.items() if n["employee_id"] != eid}
            self.reqs = {k: r for k, r in self.reqs.items() if r["employee_id"] != eid}
        if row is not None and (branch_side or row["category"] in EMP):
            del self.staff[eid]
            pid = row["person_id"]
            p = self.person.get(pid)
            if pid is not None and p is not None and p["customer_id"] is None and not any(
                    s["person_id"] == pid for s in self.staff.values()):
                del self.person[pid]
        return True, None

    def do_remove_branch_employee(self, c):
        return self._remove(c, True)

    def do_remove_warehouse_employee(self, c):
        return self._remove(c, False)

    # sales
    def do_add_to_cart(self, c):
        q = int_text(c["quantity"])
        b, prod, cust = c["branch_id"], c["product_id"], c["customer_id"]
        if q is None:
            return False, "Quantity must be a number"
        if q <= 0:
            return False, "Quantity must be greater than zero"
        if b is None or prod is None or (b, prod) not in self.stock:
            return False, "Product not found"
        have = self.stock[(b, prod)]
        if q > have:
            return False, f"Only {have} available"
        if cust not in self.customers():
            return False, "Unknown customer"
        self.stock[(b, prod)] = have - q
        cart = self._cart(str(cust), b, cust)
        cart["lines"][prod] = cart["lines"].get(prod, 0) + q
        return True, None

    def _cart(self, lk, b, cust):
        cart = self.carts.get((lk, b))
        if cart is None:
            self.next_cart += 1
            cart = self.carts[(lk, b)] = {"cart_id": self.next_cart, "customer_id": cust, "lines": {}}
        return cart

    def do_remove_from_cart(self, c):
        b, prod, cust = c["branch_id"], c["product_id"], c["customer_id"]
        cart = self.carts.get((str(cust), b)) if cust is not None else None
        if cart is None or prod not in cart["lines"]:
            return False, "Not in cart"
        q = cart["lines"].pop(prod)
        if (b, prod) in self.stock:
            self.stock[(b, prod)] += q
        return True, None

    def do_checkout(self, c):
        pm = (c["payment_method"] or "").strip().upper()
        if pm not in PAYMENT:
            return False, "Invalid payment method"
        cust, b = c["customer_id"], c["branch_id"]
        cart = self.carts.get((str(cust), b)) if cust is not None else None
        if cart is None or not cart["lines"]:
            return False, "Cart is empty"
        n = self.per_cb.get((cust, b), 0) + 1
        while f"{cust}-{n:04d}" in self.inv_ids:
            n += 1
        self.inv_ids.add(f"{cust}-{n:04d}")
        self.per_cb[(cust, b)] = self.per_cb.get((cust, b), 0) + 1
        del self.carts[(str(cust), b)]
        return True, None

    def do_edit_cart(self, c):
        act, cust, prod = c["action"], c["customer_id"], c["product_id"]
        if act not in ("add", "remove"):
            return False, "Unknown action"
        lk = str(cust) if cust is not None else f"post:{c['seq']}"
        if act == "add":
            q = int32_text(c["quantity"])
            if q is None:
                return False, "Quantity must be a number"
            if prod not in self.products:
                return False, "Product not found"
            cart = self._cart(lk, 1, cust)
            cart["lines"][prod] = cart["lines"].get(prod, 0) + q
        else:
            cart = self.carts.get((lk, 1)) if cust is not None else None
            if cart is not None:
                cart["lines"].pop(prod, None)
        return True, None

    def do_checkout_unreserved(self, c):
        cust = c["customer_id"]
        cart = self.carts.get((str(cust), 1)) if cust is not None else None
        if cart is None:
            return False, "No cart"
        self.inv_ids.add(f"L{c['seq']}")
        for p, q in cart["lines"].items():
            if p in self.products:
                self.products[p]["available_quantity"] = (self.products[p]["available_quantity"] or 0) - q
        cart["lines"] = {}
        return True, None

    def do_mark_read(self, c):
        n = self.notes.get(c["notification_id"])
        if n is None:
            return False, "Unknown notification"
        n["is_read"] = True
        return True, None

    # replenishment
    def do_request_reorder(self, c):
        q = int32_text(c["quantity"])
        if q is None:
            return False, "Invalid quantity"
        emp = self.staff.get(c["employee_id"])
        if emp is None or emp["category"] not in EMP or emp["branch_id"] is None:
            return False, "Unknown employee"
        if c["product_id"] not in self.products:
            return False, "Product not found"
        whs = sorted(w for w, row in self.warehouses.items() if row["branch_id"] == emp["branch_id"])
        if not whs:
            return False, "No warehouse assigned to this branch"
        self.next_req += 1
        rid = self.next_req
        bm = self.min_staff("branchManager", "branch_id", emp["branch_id"])
        self.reqs[rid] = {"request_id": rid, "product_id": c["product_id"], "branch_id": emp["branch_id"],
                          "warehouse_id": whs[0], "employee_id": c["employee_id"], "branch_manager_id": bm,
                          "warehouse_manager_id": None, "request_quantity": q, "req_status": "PENDING_BRANCH_MANAGER",
                          "notes": None}
        if bm is not None:
            self.notify(None, bm, "request_pending_action",
                        f"Request {rid}: employee {c['employee_id']} wants {q} units of {self.pname(c['product_id'])}",
                        rid, c["ts"])
        return True, None

    def do_branch_decision(self, c):
        if c["action"] not in ("approve", "reject"):
            return False, "Unknown action"
        r = self.reqs.get(c["request_id"])
        if r is None or r["req_status"] != "PENDING_BRANCH_MANAGER":
            return False, "Not pending"
        n = c["notes"] or ""
        if c["action"] == "reject":
            r["req_status"] = "REJECTED"
            self.notify(r["employee_id"], None, "request_rejected",
                        f"Request {r['request_id']}: turned down. {n}",
                        r["request_id"], c["ts"])
            return True, None
        have = self.wstock.get((r["warehouse_id"], r["product_id"]), 0)
        if have >= r["request_quantity"]:
            r["req_status"] = "PENDING_WAREHOUSE_EMPLOYEE"
            for s in sorted(s["staff_id"] for s in self.staff.values()
                            if s["category"] == "warehouseEmployee" and s["warehouse_id"] is not None
                            and s["warehouse_id"] == r["warehouse_id"]):
                self.notify(s, None, "request_pending_action",
                            f"Request {r['request_id']}: send {r['request_quantity']} units of {self.pname(r['product_id'])} to branch {r['branch_id']}",
                            r["request_id"], c["ts"])
        else:
            r["req_status"] = "PENDING_WAREHOUSE_MANAGER"
            wm = self.min_staff("warehouseManager", "warehouse_id", r["warehouse_id"])
            if wm is not None:
                self.notify(None, wm, "request_pending_action",
                            f"Request {r['request_id']}: buy {self.pname(r['product_id'])}, {r['request_quantity']} units wanted and {have} in stock",
                            r["request_id"], c["ts"])
        return True, None

    def _credit(self, r):
        k = (r["branch_id"], r["product_id"])
        if r["branch_id"] in self.branches:
            self.stock[k] = self.stock.get(k, 0) + r["request_quantity"]

    def do_transfer_decision(self, c):
        if c["action"] not in ("approve", "reject"):
            return False, "Unknown action"
        r = self.reqs.get(c["request_id"])
        if r is None or r["req_status"] != "PENDING_WAREHOUSE_EMPLOYEE":
            return False, "Not pending"
        k = (r["warehouse_id"], r["product_id"])
        n = c["notes"] or ""
        if c["action"] == "reject":
            r["req_status"] = "REJECTED"
            self.notify(None, r["branch_manager_id"], "request_rejected",
                        f"Request {r['request_id']}: the warehouse sends no {self.pname(r['product_id'])}. {n}",
                        r["request_id"], c["ts"])
            return True, None
        have = self.wstock.get(k, 0)
        if have < r["request_quantity"]:
            return False, "Not enough stock"
        self.wstock[k] = have - r["request_quantity"]
        self._credit(r)
        r["req_status"] = "APPROVED"
        msg = f"Request {r['request_id']}: {self.pname(r['product_id'])} is on the branch's shelf"
        self.notify(r["employee_id"], None, "request_approved", msg, r["request_id"], c["ts"])
        self.notify(None, r["branch_manager_id"], "request_approved", msg, r["request_id"], c["ts"])
        return True, None

    def do_purchase_decision(self, c):
        if c["action"] not in ("purchase", "reject"):
            return False, "Unknown action"
        r = self.reqs.get(c["request_id"])
        if r is None or r["req_status"] != "PENDING_WAREHOUSE_MANAGER":
            return False, "Not pending"
        n = c["notes"] or ""
        if c["action"] == "reject":
            r["req_status"] = "REJECTED"
            msg = f"Request {r['request_id']}: turned down. {n}"
            self.notify(None, r["branch_manager_id"], "request_rejected", msg, r["request_id"], c["ts"])
            self.notify(r["employee_id"], None, "request_rejected", msg, r["request_id"], c["ts"])
            return True, None
        bought = int32_text(c["quantity"])
        price = (self.products.get(r["product_id"]) or {}).get("price") or Decimal(0)
        if c["supplier_id"] not in self.suppliers or bought is None or c["order_status"] not in ("DONE", "ON-WAY"):
            return False, "Invalid order"
        self.next_po += 1
        cost = (price * bought).quantize(Decimal("0.01"))
        msg = (f"Request {r['request_id']}: {bought} units of {self.pname(r['product_id'])} bought for {cost} "
               f"(PO{self.next_po:04d}, {c['order_status']})")
        self.notify(None, r["branch_manager_id"], "purchase_order_created", msg, r["request_id"], c["ts"])
        self.notify(r["employee_id"], None, "purchase_order_created", msg, r["request_id"], c["ts"])
        k = (r["warehouse_id"], r["product_id"])
        if c["order_status"] == "DONE":
            self.wstock[k] = self.wstock.get(k, 0) + bought
            if self.wstock[k] >= r["request_quantity"]:
                self.wstock[k] -= r["request_quantity"]
                self._credit(r)
        r["req_status"] = "APPROVED"
        return True, None

    def do_reject_request(self, c):
        r = self.reqs.get(c["request_id"])
        if r is None or r["req_status"] in (None, "APPROVED", "REJECTED"):
            return False, "Not pending"
        r["req_status"] = "REJECTED"
        self.notify(r["employee_id"], None, "request_rejected",
                    f"Request {r['request_id']}: turned down. {c['notes'] or ''}",
                    r["request_id"], c["ts"])
        return True, None
