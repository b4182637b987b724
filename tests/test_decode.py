import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brute import decode_order
from tallystream.operators import decode as D
from tallystream.sources.topics import RECORD_SCHEMA


def _records(spark, values, topic="orders"):
    rows = [(None, None if v is None else bytearray(v), topic, 0, i,
             dt.datetime(2025, 3, 3, 10, 0, i % 60, tzinfo=dt.timezone.utc), 1)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


EDGE_PAYLOADS = [
    b'{"productId":"p","timestamp":"2018-11-26 18:00:00"}',
    b'{"productId":"p","timestamp":"2018-07-01 10:00:00"}',
    b'{"productId":"p","timestamp":1543251600000}',
    b'{"productId":"p"}',
    b'{"productId":7,"prodNum":null}',
    b'{"productId":"p","prodNum":"3"}',
    b'{"productId":"p","prodNum":3.9}',
    b'{"productId":"p","prodNum":-2}',
    b'{"productId":"p"} x',
    b'{"productId":"p","x":1}',
    b'{"ProductId":"p"}',
    b'{"productId":"p","prodNum":3000000000}',
    b'{"productId":"p","timestamp":"2018-11-26T10:00:00"}',
    b"{'productId':'p'}",
    b'[{"productId":"p"}]',
    b'{bad',
    b'null',
    b'{}',
    b'{"productId":"p","timestamp":"2018-02-30 10:00:00"}',
    b'{"productId":"p","timestamp":"2018-11-26 10:00:00.123"}',
    b'{"productId":"p","timestamp":"2018-1-2 3:04:05"}',
    b'{"productId":{"a":1}}',
    b'{"productId":"p","prodNum":"3.9"}',
    b'{"productId":"p","timestamp":"1543251600000"}',
    b'',
    None,
    b'  {"productId":" p ","productId":"q"}\r\n',
    b'{"productId":"caf\xc3\xa9","prodFee":"1.25"}',
    b'{"productId":"caf\xe9"}',
    b'{"productId":null}',
    b'{"productId":"p","prodFee":"abc"}',
    b'{"productId":"p","prodNum":true}',
    b'{"productId":"p","prodNum":-2147483648.7}',
]


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _spark_rows(spark, values):
    out = D.decode_records(_records(spark, values)).collect()
    return {r["offset"]: r for r in out}


def test_edge_payloads_match_the_rules(spark):
    got = _spark_rows(spark, EDGE_PAYLOADS)
    assert len(got) == len(EDGE_PAYLOADS)
    for i, payload in enumerate(EDGE_PAYLOADS):
        want = decode_order(payload)
        row = got[i]
        assert row["valid"] == (want is not None), payload
        if want is not None:
            for k, v in want.items():
                assert row[k] == _naive_utc(v), (payload, k, row[k], v)
        elif payload is None:
            assert row["raw_value"] is None
        else:
            assert bytes(row["raw_value"]) == payload


def test_fixed_cases(spark):
    got = _spark_rows(spark, EDGE_PAYLOADS)
    assert got[0]["order_ts"] == dt.datetime(2018, 11, 27, 1, 0)
    assert got[1]["order_ts"] == dt.datetime(2018, 7, 1, 17, 0)
    assert got[2]["order_ts"] == dt.datetime(2018, 11, 26, 17, 0)
    assert (got[3]["prod_num"], got[3]["prod_fee"]) == (0, 0.0)
    assert got[4]["product_id"] == "7"
    assert [got[i]["prod_num"] for i in (5, 6, 7)] == [3, 3, -2]
    assert got[21]["product_id"] == '{"a":1}'
    assert got[26]["product_id"] == "q"
    for i in (9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 24, 25, 28, 29, 30, 31):
        assert not got[i]["valid"], EDGE_PAYLOADS[i]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table_matches_brute_force(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/order_log.parquet"
    table = pq.read_table(path).to_pylist()
    want = {}
    for r in table:
        want[(r["topic"], r["partition"], r["offset"])] = decode_order(r["value"])
    got = {(r["topic"], r["partition"], r["offset"]): r
           for r in D.decode_records(spark.read.parquet(path)).collect()}
    assert set(got) == set(want)
    bad = []
    for k, w in want.items():
        r = got[k]
        if r["valid"] != (w is not None):
            bad.append((k, w))
        elif w is not None:
            for f, v in w.items():
                x, v = r[f], _naive_utc(v)
                if x != v:
                    bad.append((k, f, x, v))
    assert not bad, bad[:10]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejection_reasons_match_brute_force(spark, data_dir, scale):
    from collections import Counter

    from brute import decode_with_reason
    from tallystream.plans import orders

    path = f"{data_dir}/{scale}/order_log.parquet"
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    want = Counter()
    for (topic, _, _), r in seen.items():
        _, reason = decode_with_reason(r["value"])
        if reason is not None:
            day = r["timestamp"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
            want[(topic, day, reason)] += 1
    got = {(r.topic, r.record_date, r.reject_reason): r.records
           for r in orders.rejection_reasons(spark, f"{data_dir}/{scale}").collect()}
    assert got == dict(want)


def test_late_orders_lag_more_than_an_hour(spark, data_dir):
    from tallystream.plans import orders

    tables = f"{data_dir}/sf0.01"
    late = orders.late_orders(spark, tables).collect()
    assert late and all(r.lag_seconds > 3600 for r in late)
    valid = orders.decode_orders(spark, tables).collect()
    want = sum(1 for r in valid if r.order_ts is not None
               and (r.record_ts - r.order_ts).total_seconds() > 3600)
    assert len(late) == want


def test_decode_with_a_caller_schema(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    values = [b'{"id": 7, "name": "x", "score": "2.5"}', b'{"id": "8"}', b'{"id": 1.5}',
              b'{"name": "y"}', b'{"id": 1, "extra": 0}', b"not json", None]
    out = D.decode_with_schema(_records(spark, values), schema, required=["id"]).collect()
    got = {r.offset: (r.valid, *(r.decoded or ())) for r in out}
    assert got[0] == (True, 7, "x", 2.5)
    assert got[1] == (True, 8, None, None)
    assert [got[i][0] for i in range(2, 7)] == [False] * 5
    assert [bytes(r.raw_value) if r.raw_value is not None else None
            for r in sorted(out, key=lambda r: r.offset)][2:6] == values[2:6]


def test_caller_schema_with_any_names_and_nested_fields(spark):
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL("value string, timestamp long, _id string, lines array<struct<sku: string, n: int>>")
    values = [b'{"value": "v", "timestamp": 5, "_id": "k", "lines": [{"sku": "a", "n": 2}, {"sku": "b"}]}',
              b'{"lines": "no list"}', b'{"timestamp": "3d"}']
    out = sorted(D.decode_with_schema(_records(spark, values), schema).collect(), key=lambda r: r.offset)
    assert (out[0].decoded.value, out[0].decoded.timestamp, out[0].decoded._id) == ("v", 5, "k")
    assert [tuple(x) for x in out[0].decoded.lines] == [("a", 2), ("b", None)]
    assert [(r.valid, bytes(r.raw_value)) for r in out[1:]] == [(False, v) for v in values[1:]]
    assert out[0].timestamp is not None  # the broker's time stays


@pytest.mark.parametrize("field, value, ok", [
    ("prodNum", '"3d"', False), ("prodNum", '"0x1p3"', False), ("prodNum", '"1e1"', True), ("prodNum", '"7\\n"', False),
    ("prodFee", '"1f"', False), ("prodFee", '"NaN"', False), ("prodFee", '".5"', True), ("timestamp", '"-5"', False),
    ("timestamp", "-5", True), ("timestamp", '"1543190400000\\n"', False), ("timestamp", '"2018-11-26 00:00:00\\n"', False),
])
def test_only_numbers_and_times_are_accepted(spark, field, value, ok):
    payload = f'{{"productId": "p", "{field}": {value}}}'.encode()
    assert _spark_rows(spark, [payload])[0]["valid"] == ok == (decode_order(payload) is not None)


def test_audit_shuffles_no_payloads(spark, data_dir):
    plan = D.decode_audit(spark.read.parquet(f"{data_dir}/sf0.001/order_log.parquet"))._jdf.queryExecution().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("value#" in line for line in exchanges)


def test_resent_orders_and_day_close_add_up(spark, data_dir):
    from tallystream.plans import orders

    tables = f"{data_dir}/odd"
    valid = orders.decode_orders(spark, tables).collect()
    payloads = {(r.topic, r.partition, r.offset): bytes(r.value) for r in spark.read.parquet(
        f"{tables}/order_log.parquet").where("value IS NOT NULL").collect()}
    sent = {}
    for r in valid:
        sent.setdefault((r.topic, r.partition, payloads[r.topic, r.partition, r.offset]), []).append(r)
    want = {(t, p, min(r.offset for r in rows), len(rows), rows[0].product_id, rows[0].prod_num * (len(rows) - 1))
            for (t, p, _), rows in sent.items() if len(rows) > 1}
    assert {tuple(r) for r in orders.resent_orders(spark, tables).collect()} == want and want
    closed = {}
    for r in valid:
        if r.order_ts is not None:
            row = closed.setdefault((r.product_id, r.order_ts.strftime("%Y-%m-%d")), [0, 0, 0])
            late = r.record_ts.date() > r.order_ts.date()
            row[late] += r.prod_num
            row[2] += late
    assert {tuple(r[:2]): list(r[2:]) for r in orders.order_day_close(spark, tables).collect()} == closed


def test_payload_types_match_brute_force(spark, data_dir):
    import json
    from collections import Counter

    from brute import NAMES
    from tallystream.plans import orders

    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    want, seen = Counter(), set()
    for r in pq.read_table(f"{data_dir}/odd/order_log.parquet").to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            continue
        seen.add(key)
        try:
            text = r["value"].decode()
            found, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(found, dict):
            day = r["timestamp"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
            want.update((r["topic"], day, n, kinds[type(v)]) for n, v in found.items() if n in NAMES)
    rows = orders.order_payload_types(spark, f"{data_dir}/odd").collect()
    assert {tuple(r[:4]): r.records for r in rows} == dict(want)
    assert all(r.wrong_type == (r.json_type not in ("null", "number" if r.field in ("prodNum", "prodFee") else "string"))
               for r in rows)


def test_payload_counts_parse_once_and_gather_one_number_for_all_fields(spark, data_dir):
    from tallystream.plans import orders

    for query, parses in ((orders.order_payload_types, 2), (orders.order_payload_fields, 1)):
        plan = query(spark, f"{data_dir}/odd")._jdf.queryExecution()
        assert plan.optimizedPlan().toString().count("from_json(") == parses
        text = plan.executedPlan().toString()
        gathered = [line for line in text.splitlines() if "HashAggregate(keys=[" in line and "offset" in line]
        assert gathered and all("marks" in line and "fields" not in line and "types" not in line for line in gathered)


def test_payload_field_quality_matches_brute_force(spark, data_dir):
    import json
    from collections import Counter

    from brute import NAMES, decode_with_reason
    from tallystream.plans import orders

    tables = f"{data_dir}/odd"
    seen = {}
    for r in pq.read_table(f"{tables}/order_log.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    want = Counter()
    for (topic, _, _), r in seen.items():
        value = r["value"]
        if value is None:
            continue
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            continue
        _, reason = decode_with_reason(value)
        if reason in ("tombstone", "not_utf8", "not_json_object"):
            continue
        pairs = []
        start = len(text) - len(text.lstrip(" \t\r\n"))
        json.JSONDecoder(object_pairs_hook=lambda p: pairs.append(p) or dict(p)).raw_decode(
            text, start)
        top = dict(pairs[-1])
        day = r["timestamp"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
        for name in NAMES:
            key = (topic, day, name)
            want[key + ("records",)] += 1
            if name in top:
                want[key + ("present",)] += 1
                if top[name] is None:
                    want[key + ("null_values",)] += 1
                elif name in ("prodNum", "prodFee", "timestamp"):
                    probe = json.dumps({"productId": "p", name: top[name]}).encode()
                    if decode_with_reason(probe)[0] is None:
                        want[key + ("unconvertible",)] += 1
    got = Counter()
    for r in orders.order_payload_fields(spark, tables).collect():
        for col in ("records", "present", "null_values", "unconvertible"):
            if r[col]:
                got[(r.topic, r.record_date, r.field, col)] = r[col]
    assert got == want


def test_times_without_a_zone_are_utc_in_any_session(spark):
    texts = ["2020-01-01 10:00:00", "2020-01-01", "2020-01-01T10:00", "2020-01-01 10:00:00+01:00", "2020-01-01T10:00:00.5Z", "2020-07", "noon"]
    rows = [(json.dumps({"at": t, "list": [{"at": t}]}).encode(),) for t in texts]
    schema = T.StructType.fromDDL("at timestamp, list array<struct<at: timestamp>>")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = {}
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            decoded = D.decode_with_schema(spark.createDataFrame(rows, "value binary"), schema)
            found[name] = [tuple(r) for r in decoded.select("valid", F.unix_micros("decoded.at"), F.unix_micros(F.col("decoded.list")[0]["at"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["UTC"] == found["America/New_York"]
    at = [t and dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc).isoformat() for _, t, _ in found["UTC"]]
    assert at == ["2020-01-01T10:00:00+00:00", "2020-01-01T00:00:00+00:00", "2020-01-01T10:00:00+00:00", "2020-01-01T09:00:00+00:00",
                  "2020-01-01T10:00:00.500000+00:00", "2020-07-01T00:00:00+00:00", None]
