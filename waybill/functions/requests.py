"""Column expressions for API request bodies and their field rules.

A body is accepted as JSON only when it is exactly one complete JSON object. Spark's JSON reader
stops after the first value and ignores what follows, so the body is wrapped as the value of a
key followed by a sentinel key: text after the object, or an unclosed object, breaks the wrapper
and the sentinel goes missing. Text that closes the wrapper and goes on with keys of its own is
caught by a second wrapper, an array, which such text leaves with other than two elements. Values are parsed into ``map<string, variant>`` so that each
field keeps both its text and its JSON kind (a number sent as a string is told apart from a
number). Keys are lower-cased, the later of two colliding keys winning, so lookups ignore case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = "__body_end__"
_TEXT_SCHEMA = f"struct<v: map<string, string>, {_SENTINEL}: boolean>"
_KIND_SCHEMA = f"struct<v: map<string, variant>, {_SENTINEL}: boolean>"

# An address with one '@', a non-empty space-free local part and a dotted domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"
# A whole number as a path argument may spell it: optional sign, decimal digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit('{"v":'), body, F.lit(f',"{_SENTINEL}":true}}'))


# Only what the JSON standard allows: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The text up to the next number outside a string, and that number.
_BARE_NUMBER = (r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)')


def _one_value(body: Column) -> Column:
    """Whether the body is one JSON value with nothing after it that would start another."""
    both = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_SENTINEL}"]')), "array<string>",
                       _STRICT)
    return F.coalesce((F.size(both) == 2) & (F.element_at(both, -1) == _SENTINEL), F.lit(False))


def parsed_body(body: Column) -> Column:
    """``struct<fields, kinds>`` of the body's top-level keys (lower-cased), or null.

    ``fields`` maps each key to its value as text: strings decoded, numbers as
    written (``20.00``, ``1e3``), booleans and nested values as JSON text, JSON null as
    null. ``kinds`` maps each key to its JSON kind. Null when the body is null, empty,
    truncated, followed by other text, or not an object.
    """
    quoted = F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')
    parses = F.struct(F.from_json(_wrapped(body), _TEXT_SCHEMA, _STRICT).alias("text"),
                      F.from_json(_wrapped(body), _KIND_SCHEMA, _STRICT).alias("typed"),
                      F.from_json(_wrapped(quoted), _TEXT_SCHEMA, _STRICT).alias("written"),
                      _one_value(body).alias("one"))

    def entry(e: Column) -> Column:
        kind = value_kind(e["typed"])
        value = F.when(kind == "number", F.coalesce(e["written"], e["text"])).otherwise(e["text"])
        return F.struct(F.lower(e["key"]).alias("key"), value.alias("value"), kind.alias("kind"))

    def last_of_each(entries: Column) -> Column:
        """Of keys equal in lower case, the later one."""
        keys = F.transform(entries, lambda e: e["key"])
        later = F.filter(entries, lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)), lambda other: other["key"] == e["key"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(later)

    def by_key(entries: Column, part: str) -> Column:
        return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e[part])))

    def maps(entries: Column) -> Column:
        return F.struct(by_key(entries, "value").alias("fields"),
                        by_key(entries, "kind").alias("kinds"))

    def checked(p: Column) -> Column:
        # all three hold the same keys in the same order
        entries = F.transform(F.arrays_zip(
            F.map_keys(p["text"]["v"]).alias("key"), F.map_values(p["text"]["v"]).alias("text"),
            F.map_values(p["typed"]["v"]).alias("typed"),
            F.map_values(p["written"]["v"]).alias("written")), entry)
        ok = p["text"][_SENTINEL] & p["text"]["v"].isNotNull() & p["one"]
        return F.when(ok, _let(_let(entries, last_of_each), maps))

    return _let(parses, checked)


def value_kind(v: Column) -> Column:
    """The JSON kind of a variant value: string, number, boolean, null, object or array."""
    s = F.call_function("schema_of_variant", v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("number"))


def blank_text(fields: Column, name: str) -> Column:
    """The ``required`` rule on a text field: missing, null or ''."""
    v = fields[name]
    return v.isNull() | (v == "")


def blank_id(fields: Column, name: str, kinds: Column | None = None) -> Column:
    """The ``required`` rule: missing, null, '' or the number 0 (the empty values).

    With ``kinds`` only a JSON number counts as 0, so the text "0" passes as any non-empty
    text does; without it any value that reads as 0 fails.
    """
    v = fields[name]
    zero = F.coalesce(v.try_cast("decimal(38,10)") == 0, F.lit(False))
    if kinds is not None:
        zero = zero & F.coalesce(kinds[name] == "number", F.lit(False))
    return v.isNull() | (v == "") | zero


def not_positive(fields: Column, name: str) -> Column:
    """The ``gt=0`` rule: missing, null, non-numeric, or not above 0."""
    v = fields[name].try_cast("double")
    return v.isNull() | (v <= 0)


def round_money(value: Column) -> Column:
    """Round a sent number half away from zero to two places; null if it does not fit
    decimal(10,2). A number counts as the shortest decimal that reads as the same double, so both
    3.255 and 3.2549999999999999 give 3.26."""
    dec = value.try_cast("double").cast("string").try_cast("decimal(38,28)")
    return F.round(dec, 2).try_cast("decimal(10,2)")


def valid_email(email: Column) -> Column:
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def whole_number(text: Column) -> Column:
    """Parse a path argument as a bigint; null when it is not a whole number."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))
