"""Plain-Python versions of the request jobs, one request at a time, for cross-checking.

They follow the written rules directly on rows collected from small test tables; they are
deliberately naive (sequential loops, dictionaries) and share no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

EMAIL = re.compile(r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")


def parse(body):
    """(fields, kinds) with lower-cased keys (later wins), or None when not one JSON object."""
    if body is None or body == "":
        return None
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: p, parse_float=Decimal,
                           parse_constant=lambda c: None)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return None if not isinstance(pairs, list) or pairs != [] else ({}, {})
    fields, kinds = {}, {}
    for k, v in pairs:
        key = k.lower()
        fields.pop(key, None)
        kinds.pop(key, None)
        if v is None:
            fields[key], kinds[key] = None, "null"
        elif isinstance(v, bool):
            fields[key], kinds[key] = str(v).lower(), "boolean"
        elif isinstance(v, (int, Decimal)):
            fields[key], kinds[key] = v, "number"
        elif isinstance(v, str):
            fields[key], kinds[key] = v, "string"
        else:
            fields[key], kinds[key] = v, "nested"
    return fields, kinds


def blank(v):
    return v is None or v == ""


def zero_number(fields, kinds, key):
    return kinds.get(key) == "number" and Decimal(fields[key]) == 0


def required_fails(fields, kinds, key):
    return blank(fields.get(key)) or zero_number(fields, kinds, key)


def not_positive(fields, key):
    v = fields.get(key)
    try:
        return v is None or Decimal(str(v)) <= 0
    except InvalidOperation:
        return True


def round_money(v):
    d = Decimal(repr(float(v))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def whole(text):
    if text is None or not WHOLE.match(text):
        return None
    n = int(text)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def zones_create(zones, reqs):
    out = {}
    next_id = max([z["id"] for z in zones] + [0])
    for r in sorted(reqs, key=lambda r: r["seq"]):
        p = parse(r["body"])
        if r["actor_id"] is None:
            out[r["seq"]] = ("unauthorized", None)
        elif r["actor_role"] != "admin":
            out[r["seq"]] = ("forbidden", None)
        elif p is None or p[1].get("price_per_kg") == "string":
            out[r["seq"]] = ("invalid_json", None)
        else:
            f, k = p
            if (blank(f.get("name")) or k.get("name") != "string"
                    or k.get("price_per_kg") != "number" or not_positive(f, "price_per_kg")):
                out[r["seq"]] = ("invalid", None)
            elif round_money(f["price_per_kg"]) is None:
                out[r["seq"]] = ("constraint", None)
            else:
                next_id += 1
                out[r["seq"]] = ("accepted", next_id)
    return out


def shipments_create(users, zones, shipments, reqs):
    user_ids = {u["id"] for u in users}
    zone_ids = {z["id"] for z in zones}
    next_id = max([s["id"] for s in shipments] + [0])
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        p = parse(r["body"])
        if r["actor_id"] is None:
            out[r["seq"]] = ("unauthorized", None)
            continue
        if p is None or p[1].get("weight") == "string" or p[1].get("zone_id") == "string":
            out[r["seq"]] = ("invalid_json", None)
            continue
        f, k = p
        if k.get("zone_id") == "number" and Decimal(f["zone_id"]) != int(Decimal(f["zone_id"])):
            out[r["seq"]] = ("invalid_json", None)
            continue
        if (blank(f.get("origin")) or blank(f.get("destination"))
                or required_fails(f, k, "zone_id") or blank(f.get("zone_id"))
                or not_positive(f, "weight")):
            out[r["seq"]] = ("invalid", None)
            continue
        zone = int(Decimal(str(f["zone_id"])))
        if zone not in zone_ids or r["actor_id"] not in user_ids or round_money(
                f["weight"]) is None:
            out[r["seq"]] = ("constraint", None)
            continue
        next_id += 1
        out[r["seq"]] = ("accepted", next_id)
    return out


def zones_delete(zones, shipments, reqs):
    known = {z["id"] for z in zones}
    used = {s["zone_id"] for s in shipments if s["zone_id"] is not None}
    gone, out = set(), {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        zid = whole(r["path_arg"])
        if r["actor_id"] is None:
            o = "unauthorized"
        elif r["actor_role"] != "admin":
            o = "forbidden"
        elif zid is None:
            o = "invalid"
        elif zid not in known or zid in gone:
            o = "not_found"
        elif zid in used:
            o = "constraint"
        else:
            o = "deleted"
            gone.add(zid)
        out[r["seq"]] = o
    return out


def users_register(users, reqs):
    taken = {u["email"] for u in users if u["email"] is not None}
    next_id = max([u["id"] for u in users] + [0])
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        admin_action = r["action"] in ("POST /users", "POST /drivers")
        p = parse(r["body"])
        f = p[0] if p else {}
        k = p[1] if p else {}
        role = "driver" if r["action"] == "POST /drivers" else f.get("role")
        is_admin = r["actor_role"] == "admin"
        password = f.get("password")
        if admin_action and r["actor_id"] is None:
            o = "unauthorized"
        elif (admin_action and not is_admin) or (
                r["action"] == "POST /auth/register" and f.get("role") == "admin"
                and not is_admin):
            o = "forbidden"
        elif p is None:
            o = "invalid_json"
        elif (blank(f.get("name")) or not isinstance(f.get("email"), str)
              or not EMAIL.match(f["email"]) or k.get("password") != "string"
              or len(password) < 6 or blank(f.get("password_hash"))
              or role not in ("admin", "driver", "client")):
            o = "invalid"
        elif f["email"] in taken:
            o = "conflict"
        else:
            o = "accepted"
            taken.add(f["email"])
            next_id += 1
        out[r["seq"]] = (o, next_id if o == "accepted" else None)
    return out


def users_delete(users, shipments, updates, reqs):
    by_id = {u["id"]: u for u in users}
    referenced = ({s["customer_id"] for s in shipments} | {s["driver_id"] for s in shipments}
                  | {t["created_by"] for t in updates})
    gone, out = set(), {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        uid = whole(r["path_arg"])
        if r["actor_id"] is None:
            o = "unauthorized"
        elif r["actor_role"] != "admin":
            o = "forbidden"
        elif uid is None:
            o = "invalid"
        elif uid == r["actor_id"]:
            o = "self_delete"
        elif (uid not in by_id or uid in gone
              or (r["action"] == "DELETE /drivers/{id}" and by_id[uid]["role"] != "driver")):
            o = "not_found"
        elif uid in referenced:
            o = "constraint"
        else:
            o = "deleted"
            gone.add(uid)
        out[r["seq"]] = o
    return out


def addresses_add(customers, addresses, reqs):
    known = {c["id"] for c in customers}
    next_id = max([a["id"] for a in addresses] + [0])
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        cid = whole(r["path_arg"])
        p = parse(r["body"])
        if r["actor_id"] is None:
            o = "unauthorized"
        elif cid is None:
            o = "invalid"
        elif p is None:
            o = "invalid_json"
        elif (p[0].get("type") not in ("billing", "shipping", "both")
              or any(blank(p[0].get(k)) for k in ("label", "address_line1", "city", "state",
                                                   "postal_code", "country"))):
            o = "invalid"
        elif cid not in known:
            o = "not_found"
        else:
            o = "accepted"
            next_id += 1
        out[r["seq"]] = (o, next_id if o == "accepted" else None)
    return out


def is_finite(x):
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def customers_change(users, customers, reqs):
    user_ids = {u["id"] for u in users}
    cust_ids = {c["id"] for c in customers}
    profiled = {c["user_id"] for c in customers if c["user_id"] is not None}
    next_id = max([c["id"] for c in customers] + [0])
    claimed, deleted, out = set(), set(), {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        action = r["action"]
        by_path = action != "POST /customers"
        cid = whole(r["path_arg"]) if by_path else None
        p = parse(r["body"])
        f, k = p if p else ({}, {})
        new_id = None
        if r["actor_id"] is None:
            o = "unauthorized"
        elif by_path and cid is None:
            o = "invalid"
        elif action != "DELETE /customers/{id}" and p is None:
            o = "invalid_json"
        elif action == "POST /customers" and (
                required_fails(f, k, "user_id") or blank(f.get("company_name"))
                or blank(f.get("contact_person")) or blank(f.get("phone"))):
            o = "invalid"
        elif action == "PUT /customers/{id}" and (
                blank(f.get("company_name")) or blank(f.get("contact_person"))
                or blank(f.get("phone"))
                or f.get("status") not in ("active", "inactive", "suspended")):
            o = "invalid"
        elif action == "POST /customers":
            try:
                uid = int(Decimal(str(f["user_id"])))
            except (InvalidOperation, ValueError):
                uid = None
            if uid not in user_ids:
                o = "not_found"
            elif uid in profiled or uid in claimed:
                o = "conflict"
            else:
                o = "accepted"
                claimed.add(uid)
                next_id += 1
                new_id = next_id
        elif cid not in cust_ids or cid in deleted:
            o = "not_found"
        else:
            o = "accepted"
            if action == "DELETE /customers/{id}":
                deleted.add(cid)
        out[r["seq"]] = (o, new_id if action == "POST /customers" else cid)
    return out


UPDATE_ADMIN = ("PUT /users/{id}", "PUT /drivers/{id}", "POST /users/{id}/reset-password")
UPDATE_SELF = ("PUT /users/profile", "POST /users/change-password")


def users_update(users, reqs):
    by_id = {u["id"]: u for u in users}
    holders: dict = {}
    for u in users:
        holders.setdefault(u["email"], set()).add(u["id"])
    claims: dict = {}
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        action = r["action"]
        target = r["actor_id"] if action in UPDATE_SELF else whole(r["path_arg"])
        p = parse(r["body"])
        f, k = p if p else ({}, {})
        sets_identity = action in ("PUT /users/profile", "PUT /users/{id}", "PUT /drivers/{id}")
        email = f.get("email") if sets_identity else None
        if r["actor_id"] is None:
            o = "unauthorized"
        elif action in UPDATE_ADMIN and r["actor_role"] != "admin":
            o = "forbidden"
        elif action not in UPDATE_SELF and target is None:
            o = "invalid"
        elif p is None:
            o = "invalid_json"
        elif ((sets_identity and (blank(f.get("name")) or not isinstance(email, str)
                                  or not EMAIL.match(email)))
              or (action == "PUT /users/{id}" and f.get("role") not in ("admin", "driver",
                                                                         "client"))
              or (action == "PUT /drivers/{id}" and f.get("status") not in ("available", "busy",
                                                                             "offline"))
              or (action in ("POST /users/change-password", "POST /users/{id}/reset-password")
                  and blank(f.get("password_hash")))):
            o = "invalid"
        elif email is not None and (holders.get(email, set()) - {target}
                                    or (email in claims and claims[email] != target)):
            o = "conflict"
        elif target not in by_id or (action == "PUT /drivers/{id}"
                                     and by_id[target]["role"] != "driver"):
            o = "not_found"
        else:
            o = "accepted"
            if email is not None:
                claims.setdefault(email, target)
        out[r["seq"]] = o
    return out


RULES = {
    "POST /shipments": [("origin", "required"), ("destination", "required"),
                        ("zone_id", "required"), ("weight", "required gt")],
    "POST /quote": [("zone_id", "required"), ("weight", "required gt")],
    "PUT /shipments/{id}/status": [("status", "required")],
    "POST /zones": [("name", "required"), ("price_per_kg", "required gt")],
    "PUT /zones/{id}": [("name", "required"), ("price_per_kg", "required gt")],
    "POST /auth/register": [("name", "required"), ("email", "required email"),
                            ("password", "required min"), ("role", "required role")],
    "POST /users": [("name", "required"), ("email", "required email"),
                    ("password", "required min"), ("role", "required role")],
    "PUT /users/profile": [("name", "required"), ("email", "required email")],
    "PUT /users/{id}": [("name", "required"), ("email", "required email"),
                        ("role", "required role")],
    "POST /drivers": [("name", "required"), ("email", "required email"),
                      ("password", "required min")],
    "PUT /drivers/{id}": [("name", "required"), ("email", "required email"),
                          ("status", "required driver_status")],
    "POST /customers": [("user_id", "required"), ("company_name", "required"),
                        ("contact_person", "required"), ("phone", "required")],
    "PUT /customers/{id}": [("company_name", "required"), ("contact_person", "required"),
                            ("phone", "required"), ("status", "required customer_status")],
    "POST /customers/{id}/addresses": [("type", "required address_type"), ("label", "required"),
                                       ("address_line1", "required"), ("city", "required"),
                                       ("state", "required"), ("postal_code", "required"),
                                       ("country", "required")],
    "POST /users/change-password": [("password_hash", "required")],
    "POST /users/{id}/reset-password": [("password_hash", "required")],
}
ONE_OF = {"role": ("admin", "driver", "client"),
          "driver_status": ("available", "busy", "offline"),
          "customer_status": ("active", "inactive", "suspended"),
          "address_type": ("billing", "shipping", "both")}


def validate(action, body):
    """The failures list of a parsed body, or None when the body does not parse."""
    p = parse(body)
    if p is None:
        return None
    f, k = p
    failures = []
    for field, rules in RULES[action]:
        for rule in rules.split():
            if rule == "required":
                if field == "password":
                    bad = k.get("password") != "string" or f["password"] == ""
                else:
                    bad = required_fails(f, k, field)
            elif rule == "gt":
                bad = not_positive(f, field)
            elif rule == "min":
                bad = len(f["password"]) < 6
            elif rule == "email":
                bad = not isinstance(f[field], str) or not EMAIL.match(f[field])
            else:
                bad = f[field] not in ONE_OF[rule]
            if bad:
                named = rule if rule in ("required", "gt", "min", "email") else "oneof"
                failures.append(f"{field}:{named}")
                break
    return failures


def users_upsert(users, reqs):
    """{id: (name, email, role, password_hash, updated_at)} after upserting ``reqs``."""
    out = {u["id"]: (u["name"], u["email"], u["role"], u["password_hash"], u["updated_at"])
           for u in users}
    next_id = max([u["id"] for u in users] + [0])
    for r in sorted(reqs, key=lambda r: r["seq"]):
        p = parse(r["body"])
        if p is None:
            continue
        f, k = p
        if any(k.get(key) != "string" or f[key] == ""
               for key in ("name", "email", "password_hash", "role")):
            continue
        holders = [i for i, v in out.items() if v[1] == f["email"]]
        if holders:
            for i in holders:
                name, email, role, _h, _t = out[i]
                out[i] = (name, email, role, f["password_hash"], r["received_at"])
        else:
            next_id += 1
            out[next_id] = (f["name"], f["email"], f["role"], f["password_hash"],
                            r["received_at"])
    return out


def zones_insert_if_absent(zones, reqs):
    names = {z["name"] for z in zones}
    next_id = max([z["id"] for z in zones] + [0])
    kept = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        p = parse(r["body"])
        if p is None:
            continue
        f, k = p
        if k.get("name") != "string" or f["name"] == "" or k.get("price_per_kg") != "number":
            continue
        if Decimal(str(f["price_per_kg"])) <= 0 or round_money(f["price_per_kg"]) is None:
            continue
        if f["name"] in names:
            continue
        names.add(f["name"])
        next_id += 1
        kept[r["seq"]] = (next_id, f["name"], round_money(f["price_per_kg"]))
    return kept


def zones_update(zones, reqs):
    """({seq: outcome}, {id: (name, price, updated_at)}) after the batch."""
    known = {z["id"]: (z["name"], z["price_per_kg"], z["updated_at"]) for z in zones}
    after = dict(known)
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        zid = whole(r["path_arg"])
        p = parse(r["body"])
        if r["actor_id"] is None:
            o = "unauthorized"
        elif r["actor_role"] != "admin":
            o = "forbidden"
        elif zid is None:
            o = "invalid"
        elif p is None or p[1].get("price_per_kg") == "string":
            o = "invalid_json"
        elif (blank(p[0].get("name")) or p[1].get("name") != "string"
              or p[1].get("price_per_kg") != "number" or not_positive(p[0], "price_per_kg")):
            o = "invalid"
        elif round_money(p[0]["price_per_kg"]) is None:
            o = "constraint"
        elif zid not in known:
            o = "not_found"
        else:
            o = "accepted"
            after[zid] = (p[0]["name"], round_money(p[0]["price_per_kg"]), r["received_at"])
        out[r["seq"]] = o
    return out, after
