"""Topic selection, offsets, numbering and the events replay input."""

import datetime as dt

from pyspark.sql import functions as F

from compare import as_bag
from tallystream.operators import decode as D
from tallystream.operators.sequence import number_in_order
from tallystream.plans import shared
from tallystream.sources import topics as TP

T = dt.datetime(2025, 3, 3)


def _records(spark, rows):
    return spark.createDataFrame([(None, b"v", t, p, o, T, 0) for t, p, o in rows], TP.RECORD_SCHEMA)


def test_from_offsets_rules(spark):
    recs = _records(spark, [("m", p, o) for p in range(5) for o in range(4)] + [("x", 0, 0)])
    starts = spark.createDataFrame(
        [("m", 0, 2), ("m", 1, -2), ("m", 2, -1), ("m", 3, 10), ("x", 0, 0), ("y", 0, 0)],
        "topic string, partition int, start_offset long")
    got = sorted((r.partition, r.offset) for r in TP.from_offsets(recs, starts, "m").collect())
    assert got == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_topic_names_are_not_trimmed(spark):
    recs = _records(spark, [("orders", 0, 1), ("orders-web", 0, 1), ("orders", 0, 1)])
    assert TP.select_topics(recs, "orders, orders-web").count() == 1
    assert TP.select_topics(recs, "Orders").count() == 0
    assert TP.union_streams(recs, [["orders"], ["orders", "orders-web"]]).count() == 3


def test_number_in_order_matches_rank(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000).alias("k"))
    numbered = number_in_order(df, ["g"], ["k"], F.floor(F.col("k") / 37))
    want = {}
    rows = df.collect()
    for g in range(3):
        keys = sorted(r.k for r in rows if r.g == g)
        for k in set(keys):
            want[(g, k)] = keys.index(k)
    for r in numbered.collect():
        assert r.seq == want[(r.g, r.k)]


def test_events_records_decode_to_uncut_events(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    records = shared.events_order_records(spark, tables)
    assert records.select("topic", "partition", "offset").distinct().count() == records.count()
    recs = records.withColumn("key", F.lit(None).cast("binary")).withColumn(
        "timestampType", F.lit(0))
    got = as_bag(D.decode_orders(recs).select("product_id", "prod_num", "store_type").collect())
    ev = spark.read.parquet(f"{tables}/events.parquet")
    k = F.get_json_object("props", "$.k")
    want = as_bag(ev.where(k.isNotNull() & (F.col("event_id") % 97 != 0)).select(
        F.concat(F.lit("P"), k), (1 + F.col("event_id") % 5).cast("int"), "event_type").collect())
    assert got == want


def test_starting_offsets_json_lists_every_partition(spark):
    import json

    starts = spark.createDataFrame([("m", 0, 2), ("m", 2, -2)],
                                   "topic string, partition int, start_offset long")
    parts = spark.createDataFrame([("m", p) for p in range(3)] + [("n", 0)],
                                  "topic string, partition int")
    text = TP.starting_offsets_json(starts, parts).first()[0]
    assert json.loads(text) == {"m": {"0": 2, "1": -1, "2": -2}, "n": {"0": -1}}


def test_every_event_becomes_a_record(spark, data_dir):
    tables = f"{data_dir}/odd"
    records = shared.events_order_records(spark, tables)
    assert records.count() == spark.read.parquet(f"{tables}/events.parquet").count()
    assert records.where(F.col("topic").isNull()).count() > 0


def test_event_offsets_are_ranks_of_event_ids(spark, data_dir):
    import pyarrow.parquet as pq
    from collections import defaultdict

    tables = f"{data_dir}/odd"
    ids = defaultdict(list)
    for r in pq.read_table(f"{tables}/events.parquet").to_pylist():
        ids[(r["event_type"], r["event_id"] % 3)].append(r["event_id"])
    want = defaultdict(int)
    for group, values in ids.items():
        ordered = sorted(values)
        for v in values:
            want[(group, v, ordered.index(v))] += 1
    got = defaultdict(int)
    for r in shared.events_order_records(spark, tables).collect():
        got[(r.topic, r.partition, r.offset)] += 1
    assert sum(got.values()) == sum(want.values())
    want_keys = defaultdict(int)
    for (group, _, rank), n in want.items():
        want_keys[(group[0], group[1], rank)] += n
    assert dict(got) == dict(want_keys)
