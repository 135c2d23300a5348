"""A plain-Python model of the request log applied one request at a time: the brute-force check for the
Spark jobs. It reads tables as lists of dicts and follows the documented rules directly, with no
attempt at efficiency."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

ROUTES = [
    ("POST", r"/register", "register"), ("POST", r"/rent", "book"), ("POST", r"/pay", "pay"),
    ("POST", r"/return", "return"), ("POST", r"/rental/\d+/cancel", "cancel"),
    ("POST", r"/rental/\d+/extend", "extend"), ("POST", r"/owner/\d+/vehicles", "create_vehicle"),
    ("PUT", r"/owner/\d+/vehicles/\d+", "patch_vehicle"), ("PUT", r"/admin/vehicles/\d+/status", "set_vehicle_status"),
    ("PUT", r"/admin/vehicles/\d+/verification", "set_vehicle_verification"),
    ("PUT", r"/admin/owners/\d+/verification", "set_owner_verification"),
    ("PUT", r"/admin/users/\d+/status", "set_user_status"), ("PUT", r"/admin/users/\d+/password", "set_password"),
    ("PUT", r"/admin/rentals/\d+", "patch_rental"), ("PUT", r"/admin/rentals/\d+/status", "set_rental_status"),
    ("DELETE", r"/admin/users/\d+", "delete_user"),
]
REQUIRED = {
    "register": ["userType", "name", "gmail", "identityNo", "address"],
    "book": ["vehicle_id", "user_id", "rentalStartTime", "rentalEndTime", "pickupLocation", "dropoffLocation"],
    "pay": ["rental_id", "paymentAmount", "paymentMethod", "TransactionNumber"],
    "return": ["rental_id"],
}


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_log(rows):
    """rows: dicts with seq, ts, method, route, body. One parsed command per distinct seq."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        method = (r["method"] or "").strip().upper()
        kind = next((k for m, p, k in ROUTES if m == method and re.fullmatch(p, r["route"])), "unknown")
        ids = re.findall(r"\d+", r["route"])
        owner = re.match(r"^/owner/(\d+)", r["route"])
        try:
            d = json.loads(r["body"], parse_float=lambda s: s, parse_int=lambda s: s)
        except ValueError:
            d = None
        fields = {k: _text(v) for k, v in d.items()} if isinstance(d, dict) else ({} if kind == "delete_user" else None)
        reason = None
        if kind == "unknown":
            reason = "unknown_route"
        elif fields is None:
            reason = "bad_json"
        else:
            for f in REQUIRED.get(kind, []):
                if f not in fields:
                    reason = "missing_" + f
                    break
        out.append({"seq": r["seq"], "ts": r["ts"], "kind": kind, "path_id": int(ids[-1]) if ids else None,
                    "path_user_id": int(owner.group(1)) if owner else None, "fields": fields, "reason": reason})
    return out


def as_int(v):
    if v is None:
        return None
    v = v.strip()
    return int(v) if re.fullmatch(r"[+-]?\d+", v) else None


def as_money(v):
    if v is None:
        return None
    try:
        d = decimal.Decimal(v.strip())
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal("100000000") else None


def as_time(v):
    if v is None:
        return None
    v = v.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:?\d{2})?)?", v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def whole(ts):
    return ts.replace(microsecond=0)


def billed_days(s, e):
    return max(1, (e - s) // dt.timedelta(days=1))


class Model:
    def __init__(self, tables):
        self.users = {r["user_id"]: dict(r) for r in tables["users"]}
        self.renters = {r["renter_id"]: dict(r) for r in tables["renters"]}
        self.owners = {r["owner_id"]: dict(r) for r in tables["owners"]}
        self.vehicles = {r["vehicle_id"]: dict(r) for r in tables["vehicles"]}
        self.insurances = {r["insurance_id"]: dict(r) for r in tables["insurances"]}
        self.rentals = {r["rental_id"]: dict(r) for r in tables["rentals"]}
        self.payments = {r["payment_id"]: dict(r) for r in tables["payments"]}

    def renter_of(self, user_id):
        ids = [k for k, r in self.renters.items() if r["user_id"] == user_id and user_id is not None]
        return min(ids) if ids else None

    def owner_of(self, user_id):
        ids = [k for k, r in self.owners.items() if r["user_id"] == user_id and user_id is not None]
        return min(ids) if ids else None

    @staticmethod
    def next_id(table):
        return max(table, default=0) + 1

    # Order life cycle.
    def pay(self, c):
        f = c["fields"]
        rid = as_int(f.get("rental_id"))
        if rid not in self.rentals:
            return "unknown_rental", None
        amount = as_money(f.get("paymentAmount"))
        if amount is None:
            return "bad_amount", None
        pid = self.next_id(self.payments)
        self.payments[pid] = {"payment_id": pid, "rental_id": rid, "paymentAmount": amount,
                              "paymentMethod": f.get("paymentMethod"), "paymentTime": whole(c["ts"]),
                              "TransactionNumber": f.get("TransactionNumber"), "paymentStatus": "paid"}
        self.rentals[rid].update(orderStatus="confirmed", paymentStatus="paid")
        return None, pid

    def ret(self, c):
        rid = as_int(c["fields"].get("rental_id"))
        r = self.rentals.get(rid)
        if r is None:
            return "unknown_rental"
        if r["vehicle_id"] not in self.vehicles:
            return "unknown_vehicle"
        if r["orderStatus"] == "completed":
            return "already_completed"
        r.update(orderStatus="completed", returnTime=whole(c["ts"]))
        self.vehicles[r["vehicle_id"]]["status"] = "available"
        return None

    def cancel(self, c):
        f, rid = c["fields"], c["path_id"]
        uid = f.get("user_id")
        if uid is None or uid == "" or (as_int(uid) == 0 and uid.strip() == "0"):
            return "missing_user_id"
        renter = self.renter_of(as_int(uid))
        if renter is None:
            return "not_renter"
        r = self.rentals.get(rid)
        if r is None or r["renter_id"] != renter:
            return "not_found"
        if r["paymentStatus"] == "paid":
            return "already_paid"
        if r["orderStatus"] not in ("pending", "confirmed"):
            return "bad_state"
        r["orderStatus"] = "cancelled"
        if r["vehicle_id"] in self.vehicles:
            self.vehicles[r["vehicle_id"]]["status"] = "available"
        return None

    def extend(self, c):
        f, rid = c["fields"], c["path_id"]
        if not f.get("user_id") or not f.get("rentalEndTime"):
            return "missing_fields", None, None
        renter = self.renter_of(as_int(f["user_id"]))
        if renter is None:
            return "not_renter", None, None
        r = self.rentals.get(rid)
        if r is None or r["renter_id"] != renter:
            return "not_found", None, None
        if r["orderStatus"] in ("completed", "cancelled"):
            return "bad_state", None, None
        end = as_time(f["rentalEndTime"])
        if end is None:
            return "bad_time", None, None
        if r["rentalStartTime"] is None or end <= r["rentalStartTime"]:
            return "end_before_start", None, None
        fee = (self.insurances.get(r["insurance_id"]) or {}).get("fee") or decimal.Decimal(0)
        new_total = (r["dailyPrice"] or decimal.Decimal(0)) * billed_days(r["rentalStartTime"], end) + fee
        extra = max(decimal.Decimal(0), new_total - (r["totalAmount"] or decimal.Decimal(0)))
        if r["paymentStatus"] == "paid" and extra > 0:
            pid = self.next_id(self.payments)
            epoch = int((c["ts"] - dt.datetime(1970, 1, 1)).total_seconds() // 1)
            self.payments[pid] = {"payment_id": pid, "rental_id": rid, "paymentAmount": extra,
                                  "paymentMethod": "adjustment", "paymentTime": whole(c["ts"]),
                                  "TransactionNumber": f"EXTEND-{rid}-{epoch}", "paymentStatus": "pending"}
        r.update(rentalEndTime=end, totalAmount=new_total, paymentStatus="unpaid")
        return None, new_total, extra

    def book(self, c):
        f = c["fields"]
        renter = self.renter_of(as_int(f.get("user_id")))
        if renter is None:
            return "not_renter", None, None
        v = self.vehicles.get(as_int(f.get("vehicle_id")))
        if v is None:
            return "unknown_vehicle", None, None
        if (v["status"] or "").lower() != "available":
            return "vehicle_unavailable", None, None
        s, e = as_time(f.get("rentalStartTime")), as_time(f.get("rentalEndTime"))
        if s is None or e is None:
            return "bad_time", None, None
        plan = as_int(f.get("insurance_id"))
        fee = decimal.Decimal(0)
        if plan:
            if plan not in self.insurances:
                return "unknown_insurance", None, None
            fee = self.insurances[plan]["fee"] or decimal.Decimal(0)
        total = v["dailyPrice"] * billed_days(s, e) + fee if v["dailyPrice"] is not None else None
        rid = self.next_id(self.rentals)
        self.rentals[rid] = {"rental_id": rid, "vehicle_id": v["vehicle_id"], "renter_id": renter,
                             "rentalStartTime": s, "rentalEndTime": e, "totalAmount": total,
                             "orderStatus": "pending", "paymentStatus": "unpaid", "insurance_id": plan or None}
        v["status"] = "rented"
        return None, rid, total

    def register(self, c, taken):
        f = c["fields"]
        email = f.get("gmail")
        if email is not None and email.lower() in taken:
            return "email_taken", None, None
        if not f.get("password"):
            return "missing_password", None, None
        uid = self.next_id(self.users)
        self.users[uid] = {"user_id": uid, "gmail": email, "userType": f.get("userType")}
        if email is not None:
            taken.add(email.lower())
        pid = None
        if f.get("userType") == "renter":
            pid = self.next_id(self.renters)
            self.renters[pid] = {"renter_id": pid, "user_id": uid}
        elif f.get("userType") == "owner":
            pid = self.next_id(self.owners)
            self.owners[pid] = {"owner_id": pid, "user_id": uid}
        return None, uid, pid


def replay(tables, log_rows, kinds=("pay", "return", "cancel", "extend")):
    """Outcomes {seq: (kind, rental_id, reason, extra)} and the final model."""
    m, out = Model(tables), {}
    for c in parse_log(log_rows):
        if c["kind"] not in kinds or c["reason"] is not None:
            continue
        k = c["kind"]
        if k == "pay":
            reason, pid = m.pay(c)
            out[c["seq"]] = (k, as_int(c["fields"].get("rental_id")), reason, pid)
        elif k == "return":
            out[c["seq"]] = (k, as_int(c["fields"].get("rental_id")), m.ret(c), None)
        elif k == "cancel":
            out[c["seq"]] = (k, c["path_id"], m.cancel(c), None)
        else:
            reason, total, extra = m.extend(c)
            out[c["seq"]] = (k, c["path_id"], reason, (total, extra))
    return out, m


def book_all(tables, log_rows):
    m, out = Model(tables), {}
    for c in parse_log(log_rows):
        if c["kind"] == "book" and c["reason"] is None:
            out[c["seq"]] = m.book(c)
    return out, m


def register_all(tables, log_rows):
    m, out = Model(tables), {}
    taken = {u["gmail"].lower() for u in tables["users"] if u["gmail"] is not None}
    for c in parse_log(log_rows):
        if c["kind"] == "register" and c["reason"] is None:
            out[c["seq"]] = m.register(c, taken)
    return out, m


VEHICLE_PATCH_KEYS = ["carType", "lisenceNum", "year", "seatNum", "status", "photoURL", "dailyPrice", "brand",
                      "model", "location", "description"]
RENTAL_PATCH_KEYS = ["rentalStartTime", "rentalEndTime", "totalAmount", "orderStatus", "paymentStatus"]


def edits_all(tables, log_rows):
    """Outcomes {seq: reason} of the admin and owner edits, and the final model."""
    m, out = Model(tables), {}
    for c in parse_log(log_rows):
        if c["reason"] is not None:
            continue
        k, f, pid = c["kind"], c["fields"], c["path_id"]
        if k == "set_vehicle_status":
            v = f.get("status")
            reason = "missing_status" if not v else (None if v in ("available", "rented", "maintenance")
                                                     else "bad_status")
            if reason is None and pid in m.vehicles:
                m.vehicles[pid]["status"] = v
        elif k == "set_rental_status":
            v = f.get("orderStatus")
            reason = "missing_status" if not v else (
                None if v in ("pending", "confirmed", "active", "completed", "cancelled") else "bad_status")
            r = m.rentals.get(pid)
            if reason is None and r is not None:
                r["orderStatus"] = v
                if v == "completed":
                    r["returnTime"] = whole(c["ts"])
                    if r["vehicle_id"] in m.vehicles:
                        m.vehicles[r["vehicle_id"]]["status"] = "available"
        elif k == "patch_rental":
            r = m.rentals.get(pid)
            present = [x for x in RENTAL_PATCH_KEYS if x in f]
            reason = None
            if r is None:
                reason = "unknown_rental"
            elif not present:
                reason = "no_fields"
            else:
                vals = {}
                for x in present:
                    raw = f[x]
                    if x in ("rentalStartTime", "rentalEndTime"):
                        vals[x] = None if raw is None else as_time(raw)
                        if raw is not None and vals[x] is None:
                            reason = "bad_value"
                    elif x == "totalAmount":
                        vals[x] = None if raw is None else as_money(raw)
                        if raw is not None and vals[x] is None:
                            reason = "bad_value"
                    else:
                        vals[x] = raw
                if reason is None:
                    r.update(vals)
                    if vals.get("orderStatus") == "completed":
                        r["returnTime"] = whole(c["ts"])
        elif k == "patch_vehicle":
            owner = m.owner_of(c["path_user_id"])
            present = [x for x in VEHICLE_PATCH_KEYS if x in f]
            reason = "not_owner" if owner is None else ("no_fields" if not present else None)
            v = m.vehicles.get(pid)
            if reason is None and v is not None and v["owner_id"] == owner:
                for x in present:
                    raw = f[x]
                    if x in ("year", "seatNum"):
                        v[x] = as_int(raw)
                    elif x == "dailyPrice":
                        v[x] = as_money(raw)
                    else:
                        v[x] = raw
        else:
            continue
        out[c["seq"]] = reason
    return out, m


def delete_all(tables, log_rows):
    """Outcomes {seq: (reason, removed_rows)} of account deletions applied one at a time."""
    users = {}
    for u in tables["users"]:
        users.setdefault(u["user_id"], []).append(u)
    renters, owners = list(tables["renters"]), list(tables["owners"])
    vehicles, rentals = list(tables["vehicles"]), list(tables["rentals"])
    linked = {p["rental_id"] for p in tables["payments"]} | {p["rental_id"] for p in tables["rental_insurances"]}
    out = {}
    for c in parse_log(log_rows):
        if c["kind"] != "delete_user" or c["reason"] is not None:
            continue
        uid = c["path_id"]
        if uid not in users:
            out[c["seq"]] = ("unknown_user", 0)
            continue
        utype = max((u["userType"] for u in users[uid] if u["userType"] is not None), default=None)
        my_r = {r["renter_id"] for r in renters if r["user_id"] == uid}
        my_o = {o["owner_id"] for o in owners if o["user_id"] == uid}
        if utype == "renter":
            mine = [r for r in rentals if r["renter_id"] in my_r]
            blocked = any(r["rental_id"] in linked for r in mine) or bool(my_o)
            removed = len(mine) + len(my_r)
            if not blocked:
                rentals = [r for r in rentals if r["renter_id"] not in my_r]
                renters = [r for r in renters if r["user_id"] != uid]
        elif utype == "owner":
            my_v = {v["vehicle_id"] for v in vehicles if v["owner_id"] in my_o}
            blocked = any(r["vehicle_id"] in my_v for r in rentals) or bool(my_r)
            removed = len(my_v) + len(my_o)
            if not blocked:
                vehicles = [v for v in vehicles if v["owner_id"] not in my_o]
                owners = [o for o in owners if o["user_id"] != uid]
        else:
            blocked = bool(my_r) or bool(my_o)
            removed = 0
        if blocked:
            out[c["seq"]] = ("has_dependents", 0)
        else:
            out[c["seq"]] = (None, removed + len(users.pop(uid)))
    return out
