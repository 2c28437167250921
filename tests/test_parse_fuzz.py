"""Body parsing agrees with Python's JSON parser on many generated bodies, odd ones included.

The bodies are made up for the test: random objects, then truncated, padded, nested, or given
keys that differ only in case.
"""

from __future__ import annotations

import json
import math
import random
import time

from pyspark.sql import functions as F

from tests import brute
from waybill.functions.requests import parsed_body, round_money
from waybill.schemas import TABLES
from waybill.sources.requests import parse_requests


def random_value(rng: random.Random, depth: int = 0):
    pick = rng.randrange(8 if depth < 2 else 6)
    if pick == 0:
        return rng.choice(["", " ", "x", "café", "a\"b", "línea\nnueva", "GEX0000001"])
    if pick == 1:
        return rng.randint(-5, 10 ** 6)
    if pick == 2:
        return round(rng.uniform(-10, 1000), rng.randint(0, 4))
    if pick == 3:
        return rng.choice([True, False])
    if pick == 4:
        return None
    if pick == 5:
        return rng.choice(["1.22", "0", "-1"])
    if pick == 6:
        return [random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return {k: random_value(rng, depth + 1) for k in rng.sample(["a", "b", "C"], 2)}


def random_body(rng: random.Random) -> str | None:
    keys = ["name", "Name", "email", "weight", "zone_id", "password", "Status", "x"]
    obj = {k: random_value(rng) for k in rng.sample(keys, rng.randint(0, 5))}
    text = json.dumps(obj, ensure_ascii=rng.choice([True, False]))
    mode = rng.randrange(7)
    if mode == 0:
        return text[: rng.randint(0, max(0, len(text) - 1))]
    if mode == 4:  # text that goes on after the object, in the shape of more keys or values
        return text + rng.choice([',"z":1', ',"z":{"b":2}', ',"v":{"b":2}', ',{"b":2}', ",1"])
    if mode == 1:
        return text + rng.choice([" trailing", "}", "]", " ", "\n"])
    if mode == 2:
        return rng.choice(["", None, "null", "[]", "[1, 2]", '"text"', "42", "{", "}"])
    if mode == 3:
        return "  " + text + "  "
    return text


def test_parsing_agrees_with_python_json(spark):
    rng = random.Random(7)
    bodies = [random_body(rng) for _ in range(400)]
    rows = [(i, None, 1, "client", "POST /x", None, b) for i, b in enumerate(bodies)]
    cols = [f.name for f in TABLES["api_requests"].fields]
    data = [dict(zip(["seq", "received_at", "actor_id", "actor_role", "action", "path_arg",
                      "body"], r)) for r in rows]
    df = spark.createDataFrame([tuple(d[c] for c in cols) for d in data],
                               TABLES["api_requests"])
    got = {r["seq"]: r for r in parse_requests(df).collect()}
    for i, body in enumerate(bodies):
        want = brute.parse(body)
        if body is not None and body.strip() == "[]":
            want = None  # an empty array is not an object
        row = got[i]
        assert (row["outcome"] == "parsed") == (want is not None), body
        if want is None:
            continue
        fields, kinds = want
        assert set(row["fields"]) == set(fields) - {"password"}, body
        for key, value in fields.items():
            if key == "password":
                continue
            if kinds[key] == "string":
                assert row["fields"][key] == value, body
            elif kinds[key] == "null":
                assert row["fields"][key] is None, body
            elif kinds[key] == "number":
                assert brute.Decimal(row["fields"][key]) == brute.Decimal(str(value)), body


def test_numbers_stay_as_written_and_money_rounds_once(spark):
    bodies = ['{"a": 20.00, "b": 1e3, "c": "7.10", "d": [1.50]}',
              '{"a": 1.2649999999999999, "b": 0.0049999999999999}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        parsed_body(F.col("body"))["fields"].alias("f"))
    first, second = (r["f"] for r in df.collect())
    assert (first["a"], first["b"], first["c"]) == ("20.00", "1e3", "7.10")
    money = df.select(round_money(F.col("f")["a"]), round_money(F.col("f")["b"])).collect()
    assert [str(v) for v in money[1]] == ["1.27", "0.00"], second


def test_only_standard_json_is_accepted(spark):
    bodies = ["{'a': 1}", '{"a": NaN}', '{"a": Infinity}', '{"a": 1} x', '{"a": 1}{"b": 2}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert df.where(parsed_body(F.col("body")).isNotNull()).count() == 0


def test_many_keys_take_time_in_proportion(spark):
    def seconds(keys: int) -> float:
        body = "{" + ",".join(f'"K{i}": {i}.50' for i in range(keys)) + "}"
        df = spark.createDataFrame([(body,)] * 50, "body string").repartition(1)
        best = math.inf
        for _ in range(3):
            start = time.perf_counter()
            rows = df.select(parsed_body(F.col("body"))["fields"].alias("f")).collect()
            best = min(best, time.perf_counter() - start)
        assert rows[0]["f"][f"k{keys - 1}"] == f"{keys - 1}.50" and len(rows[0]["f"]) == keys
        return best

    assert seconds(200) < 20 * seconds(20)
