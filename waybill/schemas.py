"""Declared schema of the parcel-delivery tables, as data.

Every job reads its inputs through these types, never through inference. Besides the column
types the module holds what the database schema declares about each table: NOT NULL columns,
defaults, CHECK domains, length limits, unique columns and foreign keys. The audit job and the
conform job are driven by these declarations, so a rule is stated once, here.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)
DIMENSIONS = T.StructType(
    [
        T.StructField("length", T.DoubleType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ]
)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "ts": T.TimestampNTZType(),
    "date": T.DateType(),
    "dec10_2": T.DecimalType(10, 2),
    "dec12_2": T.DecimalType(12, 2),
    "dec3_2": T.DecimalType(3, 2),
    "dec5_2": T.DecimalType(5, 2),
    "point": POINT,
    "dimensions": DIMENSIONS,
    "strings": T.ArrayType(T.StringType()),
    "double": T.DoubleType(),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Column order and types of the canonical (extended) schema.
TABLES: dict[str, T.StructType] = {
    "users": _struct(
        "id bigint, name string, email string, password_hash string, role string, phone string,"
        " avatar_url string, is_active boolean, last_login ts, created_at ts, updated_at ts"
    ),
    "zones": _struct(
        "id bigint, name string, description string, price_per_kg dec10_2, countries strings,"
        " is_active boolean, created_at ts, updated_at ts"
    ),
    "customers": _struct(
        "id bigint, user_id bigint, company_name string, contact_person string, phone string,"
        " alternate_phone string, email string, website string, tax_id string,"
        " business_type string,"
        " business_registration string, status string, credit_limit dec12_2, payment_terms string,"
        " preferred_currency string, notes string, created_at ts, updated_at ts"
    ),
    "customer_addresses": _struct(
        "id bigint, customer_id bigint, type string, label string, address_line1 string,"
        " address_line2 string, city string, state_province string, postal_code string,"
        " country string, is_default boolean, coordinates point, created_at ts, updated_at ts"
    ),
    "drivers": _struct(
        "id bigint, user_id bigint, license_number string, license_expiry date,"
        " vehicle_type string,"
        " vehicle_number string, vehicle_model string, vehicle_year int, insurance_number string,"
        " insurance_expiry date, status string, current_location string, coordinates point,"
        " rating dec3_2, total_deliveries int, successful_deliveries int,"
        " emergency_contact_name string, emergency_contact_phone string, hire_date date,"
        " created_at ts, updated_at ts"
    ),
    "shipments": _struct(
        "id bigint, tracking_number string, origin string, destination string,"
        " origin_coordinates point, destination_coordinates point, weight dec10_2,"
        " dimensions dimensions, package_type string, zone_id bigint, status string,"
        " priority string, customer_id bigint, driver_id bigint, estimated_cost dec10_2,"
        " actual_cost dec10_2, estimated_delivery_date ts, actual_delivery_date ts, pickup_date ts,"
        " special_instructions string, fragile boolean, requires_signature boolean,"
        " insurance_value dec10_2, payment_method string, payment_status string, created_at ts,"
        " updated_at ts"
    ),
    "tracking_updates": _struct(
        "id bigint, shipment_id bigint, status string, location string, coordinates point,"
        " description string, driver_notes string, photo_url string, temperature dec5_2,"
        " humidity dec5_2, timestamp ts, created_by bigint, created_at ts"
    ),
    "driver_ratings": _struct(
        "id bigint, shipment_id bigint, driver_id bigint, customer_id bigint, rating int,"
        " feedback string, created_at ts"
    ),
    "notifications": _struct(
        "id bigint, user_id bigint, title string, message string, type string, is_read boolean,"
        " related_shipment_id bigint, created_at ts"
    ),
    "system_settings": _struct(
        "id bigint, key string, value string, description string, updated_at ts"
    ),
    # Raw feeds: a status feed, a quote feed and the API request log.
    "status_changes": _struct(
        "seq bigint, shipment_id bigint, status string, location string, ts ts, actor_id bigint,"
        " actor_role string, received_at ts"
    ),
    "quote_requests": _struct(
        "seq bigint, weight double, zone_id bigint, actor_id bigint, received_at ts"
    ),
    "api_requests": _struct(
        "seq bigint, received_at ts, actor_id bigint, actor_role string, action string,"
        " path_arg string, body string"
    ),
}

# The ten domain tables, in the order the reset report lists them.
DOMAIN_TABLES = [
    "users",
    "zones",
    "customers",
    "customer_addresses",
    "drivers",
    "shipments",
    "tracking_updates",
    "driver_ratings",
    "notifications",
    "system_settings",
]

# NOT NULL columns besides the primary key id.
NOT_NULL: dict[str, list[str]] = {
    "users": ["name", "email", "password_hash", "role"],
    "zones": ["name", "price_per_kg"],
    "customers": ["company_name", "contact_person", "phone"],
    "customer_addresses": ["type", "label", "address_line1", "city", "country"],
    "drivers": [],
    "shipments": ["tracking_number", "origin", "destination", "weight", "estimated_cost"],
    "tracking_updates": ["status"],
    "driver_ratings": [],
    "notifications": ["title", "message"],
    "system_settings": ["key"],
}

# CHECK domains: the allowed values of each constrained text column.
CHECKS: dict[str, dict[str, list[str]]] = {
    "users": {"role": ["admin", "driver", "client"]},
    "customers": {"status": ["active", "inactive", "suspended"]},
    "customer_addresses": {"type": ["billing", "shipping", "both"]},
    "drivers": {"status": ["available", "busy", "offline", "suspended"]},
    "shipments": {
        "priority": ["low", "normal", "high", "urgent"],
        "payment_status": ["pending", "paid", "refunded"],
    },
    "notifications": {"type": ["info", "success", "warning", "error"]},
}

# Numeric CHECK ranges (inclusive).
RANGES: dict[str, dict[str, tuple[int, int]]] = {"driver_ratings": {"rating": (1, 5)}}

# VARCHAR(n) limits, in characters.
LENGTHS: dict[str, dict[str, int]] = {
    "users": {"name": 255, "email": 255, "password_hash": 255, "role": 20, "phone": 50,
              "avatar_url": 500},
    "zones": {"name": 255},
    "customers": {"company_name": 255, "contact_person": 255, "phone": 50, "alternate_phone": 50,
                  "email": 255, "website": 255, "tax_id": 100, "business_type": 100,
                  "business_registration": 100, "status": 20, "payment_terms": 100,
                  "preferred_currency": 3},
    "customer_addresses": {"type": 20, "label": 50, "address_line1": 255, "address_line2": 255,
                           "city": 100, "state_province": 100, "postal_code": 20,
                           "country": 100},
    "drivers": {"license_number": 100, "vehicle_type": 50, "vehicle_number": 50,
                "vehicle_model": 100, "insurance_number": 100, "status": 20,
                "current_location": 255, "emergency_contact_name": 255,
                "emergency_contact_phone": 50},
    "shipments": {"tracking_number": 255, "origin": 255, "destination": 255, "package_type": 50,
                  "status": 50, "priority": 20, "payment_method": 50, "payment_status": 20},
    "tracking_updates": {"status": 50, "location": 255, "photo_url": 500},
    "notifications": {"title": 255, "type": 50},
    "system_settings": {"key": 100},
}

# UNIQUE columns other than the primary key.
UNIQUE: dict[str, list[str]] = {
    "users": ["email"],
    "customers": ["user_id"],
    "drivers": ["user_id"],
    "shipments": ["tracking_number"],
    "system_settings": ["key"],
}

# Foreign keys: (column, parent table, cascade on parent delete).
FOREIGN_KEYS: dict[str, list[tuple[str, str, bool]]] = {
    "customers": [("user_id", "users", True)],
    "customer_addresses": [("customer_id", "customers", True)],
    "drivers": [("user_id", "users", True)],
    "shipments": [("zone_id", "zones", False), ("customer_id", "users", False),
                  ("driver_id", "users", False)],
    "tracking_updates": [("shipment_id", "shipments", True), ("created_by", "users", False)],
    "driver_ratings": [("shipment_id", "shipments", True), ("driver_id", "users", True),
                       ("customer_id", "users", True)],
    "notifications": [("user_id", "users", True), ("related_shipment_id", "shipments", False)],
}

# Column defaults as Spark SQL expressions; "now" stands for the job's clock.
DEFAULTS: dict[str, dict[str, str]] = {
    "users": {"is_active": "true", "created_at": "now", "updated_at": "now"},
    "zones": {"is_active": "true", "created_at": "now", "updated_at": "now"},
    "customers": {"status": "'active'", "credit_limit": "0", "preferred_currency": "'XOF'",
                  "created_at": "now", "updated_at": "now"},
    "customer_addresses": {"country": "'Burkina Faso'", "is_default": "false",
                           "created_at": "now", "updated_at": "now"},
    "drivers": {"status": "'available'", "rating": "0", "total_deliveries": "0",
                "successful_deliveries": "0", "hire_date": "to_date(now)",
                "created_at": "now", "updated_at": "now"},
    "shipments": {"package_type": "'standard'", "status": "'pending'", "priority": "'normal'",
                  "estimated_cost": "0", "fragile": "false", "requires_signature": "false",
                  "insurance_value": "0", "payment_method": "'cash_on_delivery'",
                  "payment_status": "'pending'", "created_at": "now", "updated_at": "now"},
    "tracking_updates": {"timestamp": "now", "created_at": "now"},
    "driver_ratings": {"created_at": "now"},
    "notifications": {"type": "'info'", "is_read": "false", "created_at": "now"},
    "system_settings": {"updated_at": "now"},
}

# Older schema variants name some columns differently.
RENAMES: dict[str, dict[str, str]] = {"customer_addresses": {"state": "state_province"}}


def schema(table: str) -> T.StructType:
    """The declared StructType of a table."""
    return TABLES[table]


def columns(table: str) -> list[str]:
    return [f.name for f in TABLES[table].fields]
