"""Request screening: field validation, route authorization and tracking-number screening.

The field rules are the declared validation tags of each request type, kept here as data:
for every route with a body, the fields in declaration order and the rules each must pass.
A field failing ``required`` is not checked further; the first failed rule of each field is
reported as ``field:rule``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import requests as R
from waybill.functions.tracking import screen_tracking_number

_REGISTRATION = [("name", ["required"]), ("email", ["required", "email"]),
                 ("password", ["required", "min=6"]),
                 ("role", ["required", "oneof=admin driver client"])]

# Route template -> [(field, rules)] in declaration order.
REQUEST_RULES: dict[str, list[tuple[str, list[str]]]] = {
    "POST /shipments": [("origin", ["required"]), ("destination", ["required"]),
                        ("zone_id", ["required"]), ("weight", ["required", "gt=0"])],
    "POST /quote": [("zone_id", ["required"]), ("weight", ["required", "gt=0"])],
    "PUT /shipments/{id}/status": [("status", ["required"])],
    "POST /zones": [("name", ["required"]), ("price_per_kg", ["required", "gt=0"])],
    "PUT /zones/{id}": [("name", ["required"]), ("price_per_kg", ["required", "gt=0"])],
    "POST /auth/register": _REGISTRATION,
    "POST /users": _REGISTRATION,
    "PUT /users/profile": [("name", ["required"]), ("email", ["required", "email"])],
    "PUT /users/{id}": [("name", ["required"]), ("email", ["required", "email"]),
                        ("role", ["required", "oneof=admin driver client"])],
    "POST /drivers": [("name", ["required"]), ("email", ["required", "email"]),
                      ("password", ["required", "min=6"])],
    "PUT /drivers/{id}": [("name", ["required"]), ("email", ["required", "email"]),
                          ("status", ["required", "oneof=available busy offline"])],
    "POST /customers": [("user_id", ["required"]), ("company_name", ["required"]),
                        ("contact_person", ["required"]), ("phone", ["required"])],
    "PUT /customers/{id}": [("company_name", ["required"]), ("contact_person", ["required"]),
                            ("phone", ["required"]),
                            ("status", ["required", "oneof=active inactive suspended"])],
    "POST /customers/{id}/addresses": [
        ("type", ["required", "oneof=billing shipping both"]), ("label", ["required"]),
        ("address_line1", ["required"]), ("city", ["required"]), ("state", ["required"]),
        ("postal_code", ["required"]), ("country", ["required"])],
    "POST /users/change-password": [("password_hash", ["required"])],
    "POST /users/{id}/reset-password": [("password_hash", ["required"])],
}

# Routes anyone may call, signed in or not.
PUBLIC_ACTIONS = ["POST /auth/register", "POST /quote", "GET /zones",
                  "GET /shipments/{tracking_number}"]
# Routes that need an administrator.
ADMIN_ACTIONS = ["GET /users", "POST /users", "PUT /users/{id}", "DELETE /users/{id}",
                 "POST /users/{id}/reset-password", "GET /customers", "GET /customers/stats",
                 "GET /drivers", "POST /drivers", "PUT /drivers/{id}", "DELETE /drivers/{id}",
                 "POST /zones", "PUT /zones/{id}", "DELETE /zones/{id}"]


def _rule_fails(field: str, rule: str) -> Column:
    f = F.col("fields")
    if field == "password":
        n = F.col("password_length")
        if rule == "required":
            return n.isNull() | (n == 0)
        return n < int(rule.split("=")[1])
    value = f[field]
    if rule == "required":
        return R.blank_id(f, field, F.col("kinds"))
    if rule == "email":
        return ~R.valid_email(value)
    if rule.startswith("oneof="):
        return ~F.coalesce(value.isin(rule.split("=")[1].split()), F.lit(False))
    if rule == "gt=0":
        return R.not_positive(f, field)
    raise ValueError(rule)


def _field_failure(field: str, rules: list[str]) -> Column:
    """``field:rule`` of the first failed rule, or null."""
    expr = None
    for rule in reversed(rules):
        tag = f"{field}:{rule.split('=')[0]}"
        fail = F.coalesce(_rule_fails(field, rule), F.lit(False))
        this = F.when(fail, F.lit(tag))
        expr = this if expr is None else this.otherwise(expr)
    return expr


def failures_column(action: str) -> Column:
    checks = [_field_failure(f, rules) for f, rules in REQUEST_RULES[action]]
    return F.array_compact(F.array(*checks))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Check each parsed body against its route's rules: ``valid`` and ``failures``."""
    rows = parsed.where((F.col("outcome") == "parsed")
                        & F.col("action").isin(list(REQUEST_RULES)))
    failures = reduce(
        lambda acc, a: acc.when(F.col("action") == a, failures_column(a)),
        list(REQUEST_RULES)[1:],
        F.when(F.col("action") == list(REQUEST_RULES)[0],
               failures_column(list(REQUEST_RULES)[0])))
    out = rows.select("seq", "action", failures.alias("failures"))
    return out.select("seq", "action", (F.size("failures") == 0).alias("valid"), "failures")


def access_decision(action: Column, actor_id: Column, actor_role: Column) -> Column:
    """'allowed', 'unauthorized' or 'forbidden' from the route and the caller."""
    return (F.when(action.isin(PUBLIC_ACTIONS), "allowed")
            .when(actor_id.isNull(), "unauthorized")
            .when(action.isin(ADMIN_ACTIONS)
                  & ~F.coalesce(actor_role == "admin", F.lit(False)), "forbidden")
            .otherwise("allowed"))


def authorize_requests(api_requests: DataFrame) -> DataFrame:
    """Label every request with its access decision; a label, not a security boundary."""
    return api_requests.select(
        "seq", "action",
        access_decision(F.col("action"), F.col("actor_id"), F.col("actor_role"))
        .alias("decision"))


def tracking_numbers_screen(api_requests: DataFrame) -> DataFrame:
    """Public tracking lookups with whether their number has the accepted form."""
    lookups = api_requests.where(F.col("action") == "GET /shipments/{tracking_number}")
    return lookups.select("seq", F.col("path_arg").alias("tracking_number"),
                          screen_tracking_number(F.col("path_arg")).alias("valid"))
