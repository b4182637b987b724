"""The streaming jobs on small landed files: per-batch output, store and restart."""

import datetime as dt
import json
import os
import tempfile

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallystream.plans.words import with_file_numbers
from tallystream.sinks.store import write_store
from tallystream.sources.lines import LINE_SCHEMA, line_stream
from tallystream.sources.store import STORE_SCHEMA, read_store
from tallystream.sources.topics import RECORD_SCHEMA, topic_stream
from tallystream.streaming import jobs as J

UTC = dt.timezone.utc
STORE = [
    ("d1", "a", "10", dt.datetime(2018, 11, 26, 8, 0), "2018-11-26"),
    ("d2", "c", "5", dt.datetime(2018, 11, 26, 8, 0), "2018-11-26"),
    ("d3", "b", "99", dt.datetime(2018, 11, 25, 20, 0), "2018-11-25"),
]
# Four arrival batches: (arrival time, [(product, quantity), ...]).
BATCHES = [
    (dt.datetime(2018, 11, 26, 10, 0), [("a", 2), ("a", 3), ("b", 1)]),
    (dt.datetime(2018, 11, 26, 23, 0), [("a", 4)]),
    (dt.datetime(2018, 11, 27, 1, 0), [("a", -1)]),
    (dt.datetime(2018, 11, 28, 12, 0), [("b", 7)]),
]


def _land(spark, folder, i, rows, schema):
    tmp = f"{folder}-tmp/{i}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    name = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{tmp}/{name}", f"{folder}/part-{i:04d}.parquet")
    os.utime(f"{folder}/part-{i:04d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _order_rows(i, at, orders):
    rows = []
    for j, (product, qty) in enumerate(orders):
        payload = json.dumps({"productId": product, "prodNum": qty}).encode()
        rows.append((None, payload, "orders", 0, i * 10 + j, at.replace(tzinfo=UTC), 1))
    rows.append((None, b"{bad", "orders", 0, i * 10 + 9, at.replace(tzinfo=UTC), 1))
    if i == 0:
        rows.append(rows[0])
    return rows


def _plan(spark):
    work = tempfile.mkdtemp(prefix="totals-job-")
    plan = J.TotalsJobPlan(job_dir=f"{work}/job", store=f"{work}/store")
    write_store(spark.createDataFrame(STORE, STORE_SCHEMA), plan.store)
    return work, plan


def _start(spark):
    return spark.createDataFrame([(BATCHES[0][0], "2018-11-26")], "start_ts timestamp, seed_day string")


def test_totals_job_batches_and_store(spark):
    work, plan = _plan(spark)
    for i, (at, orders) in enumerate(BATCHES):
        _land(spark, f"{work}/landing", i, _order_rows(i, at, orders), RECORD_SCHEMA)
    stream = topic_stream(spark, f"{work}/landing", topics="orders,orders-web",
                          max_files_per_trigger=1)
    J.run_product_totals(spark, stream, plan, start=_start(spark))
    emitted = spark.read.parquet(plan.emitted)
    per_batch = sorted((r.batch_id, r.product_id, r.total_count) for r in emitted.collect())
    assert per_batch == [(0, "a", 15), (0, "b", 1), (1, "a", 19), (2, "a", 18), (3, "b", 7)]
    store = sorted((r.product_id, r.record_date, r.total_count, r.updated_at)
                   for r in read_store(spark, plan.store).collect())
    assert store == [
        ("a", "2018-11-26", "19", dt.datetime(2018, 11, 26, 23, 0)),
        ("a", "2018-11-27", "18", dt.datetime(2018, 11, 27, 1, 0)),
        ("b", "2018-11-25", "99", dt.datetime(2018, 11, 25, 20, 0)),
        ("b", "2018-11-26", "1", dt.datetime(2018, 11, 26, 10, 0)),
        ("b", "2018-11-28", "7", dt.datetime(2018, 11, 28, 12, 0)),
        ("c", "2018-11-26", "5", dt.datetime(2018, 11, 26, 8, 0)),
    ]
    quarantine = spark.read.parquet(plan.quarantine)
    assert quarantine.count() == len(BATCHES)
    assert quarantine.select("topic", "partition", "offset").distinct().count() == len(BATCHES)


def test_totals_job_resumes_without_reseeding(spark):
    work, plan = _plan(spark)
    for i in (0, 1):
        _land(spark, f"{work}/landing", i, _order_rows(i, *BATCHES[i]), RECORD_SCHEMA)

    def stream():
        return topic_stream(spark, f"{work}/landing", topics="orders", max_files_per_trigger=1)

    J.run_product_totals(spark, stream(), plan, start=_start(spark))
    for i in (2, 3):
        _land(spark, f"{work}/landing", i, _order_rows(i, *BATCHES[i]), RECORD_SCHEMA)
    crashed = []

    def crash(batch_id, stage):
        if not crashed and stage == "emitted":
            crashed.append(batch_id)
            raise RuntimeError("stopped inside a batch")

    try:
        J.run_product_totals(spark, stream(), plan, start=_start(spark), hook=crash)
    except StreamingQueryException:
        pass
    assert len(crashed) == 1 and crashed[0] >= 2
    J.run_product_totals(spark, stream(), plan, start=_start(spark))
    final = sorted(map(tuple, J.stored_results(spark, plan).collect()))
    assert final == [
        ("a", "2018-11-26", 19, dt.datetime(2018, 11, 26, 23, 0)),
        ("a", "2018-11-27", 18, dt.datetime(2018, 11, 27, 1, 0)),
        ("b", "2018-11-26", 1, dt.datetime(2018, 11, 26, 10, 0)),
        ("b", "2018-11-28", 7, dt.datetime(2018, 11, 28, 12, 0)),
    ]
    assert spark.read.parquet(plan.quarantine).count() == len(BATCHES)


def test_line_word_count_counts_each_file_alone(spark):
    work = tempfile.mkdtemp(prefix="line-count-")
    files = [["a b a", "", "b\r"], ["a", "   "]]
    for i, lines in enumerate(files):
        rows = [(f"f{i}", n + 1, dt.datetime(2025, 3, 3, i), v) for n, v in enumerate(lines)]
        _land(spark, f"{work}/landing", i, rows, LINE_SCHEMA)
    J.run_line_word_count(line_stream(spark, f"{work}/landing"), f"{work}/out")
    counts = sorted(map(tuple, J.counted_words(spark, f"{work}/out", "file_path").collect()))
    assert counts == [("f0", "", 1), ("f0", "a", 2), ("f0", "b", 1), ("f0", "b\r", 1),
                      ("f1", "a", 1)]
    J.run_line_source(line_stream(spark, f"{work}/landing"), f"{work}/src")
    landed = with_file_numbers(spark.read.parquet(f"{work}/src/lines"))
    assert {(r.file_path, r.batch_no) for r in landed.collect()} == {("f0", 1), ("f1", 2)}
    assert J.word_preview(spark, f"{work}/out", "file_path").count() == 5


def test_text_landing_keeps_carriage_returns(spark):
    from tallystream.sinks.topics import as_messages, publish_stream

    work = tempfile.mkdtemp(prefix="text-landing-")
    os.makedirs(f"{work}/landing")
    with open(f"{work}/landing/a.txt", "wb") as f:
        f.write("x y\r\n﻿z\n\n".encode())
    lines = line_stream(spark, f"{work}/landing", landed_as="text")
    J.run_line_word_count(lines, f"{work}/out")
    counts = {(r.word, r.word_count) for r in J.counted_words(spark, f"{work}/out", "file_path").collect()}
    assert counts == {("x", 1), ("y\r", 1), ("﻿z", 1), ("", 1)}
    stream = line_stream(spark, f"{work}/landing", landed_as="text")
    publish_stream(as_messages(stream, F.col("value"), "message"), f"{work}/topic", f"{work}/ck")
    published = spark.read.parquet(f"{work}/topic").collect()
    assert sorted(bytes(r.value) for r in published) == sorted(
        [b"x y\r", "﻿z".encode(), b""])
    assert all(r.key is None and r.topic == "message" for r in published)


def test_event_batches_streamed_one_by_one_match_the_table_form(spark, data_dir):
    from tallystream.functions.time import floor_to_seconds
    from tallystream.plans import shared

    tables = f"{data_dir}/sf0.01"
    events = spark.read.parquet(f"{tables}/events.parquet")
    k = F.get_json_object("props", "$.k")
    early = events.where(k.isNotNull() & (F.col("ts") < F.lit("2024-01-04 00:00:00").cast(
        "timestamp_ntz")))
    records = early.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(F.struct(F.concat(F.lit("P"), k).alias("productId"),
                                    (F.lit(1) + F.col("event_id") % 5).alias("prodNum"))),
                 "UTF-8").alias("value"),
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        F.col("event_id").alias("offset"),
        F.to_utc_timestamp(F.col("ts").cast("timestamp"), "UTC").alias("timestamp"),
        F.lit(1).alias("timestampType"))
    batches = records.withColumn("batch", floor_to_seconds(F.col("timestamp"), 43_200))
    work = tempfile.mkdtemp(prefix="event-stream-")
    starts = sorted(r.batch for r in batches.select("batch").distinct().collect())
    for i, b in enumerate(starts):
        rows = [tuple(r) for r in batches.where(F.col("batch") == b).drop("batch").collect()]
        _land(spark, f"{work}/landing", i, rows, RECORD_SCHEMA)
    stream = topic_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    _, plan = _plan(spark)
    J.run_product_totals(spark, stream, plan, start=_start(spark), seeded=False, idle_seconds=86_400, batch_seconds=43_200)
    seen = [tuple(r) for r in spark.read.parquet(plan.emitted).select("batch_ts", "product_id", "total_count").collect()]
    table = {tuple(r) for r in shared.events_stream_totals(spark, tables).collect()}
    assert len(starts) == 6 and len(table) == 490
    assert sorted(seen) == sorted(table)


def _run_in_parts(spark, parts):
    """The store's totals after orders, as (time, product, quantity), arrived in these parts."""
    work, plan = _plan(spark)
    start = spark.createDataFrame([(dt.datetime(2018, 11, 26, 8), "2018-11-26")], "start_ts timestamp, seed_day string")
    offset = 0
    for i, part in enumerate(parts):
        rows = []
        for at, product, quantity in part:
            value = b"{bad" if product is None else json.dumps({"productId": product, "prodNum": quantity}).encode()
            rows.append((None, value, "orders", 0, offset, at.replace(tzinfo=UTC), 1))
            offset += 1
        _land(spark, f"{work}/landing", i, rows, RECORD_SCHEMA)
    J.run_product_totals(spark, topic_stream(spark, f"{work}/landing", max_files_per_trigger=1), plan, start=start)
    totals = {(r.product_id, r.record_date): r.total_count for r in J.stored_results(spark, plan).collect()}
    return totals, spark.read.schema("offset long").parquet(plan.quarantine).count()


def test_totals_do_not_depend_on_the_triggers(spark):
    day = dt.datetime(2018, 11, 26, 10)
    orders = [(day + dt.timedelta(seconds=s), p, q) for s, p, q in [
        (0, "a", 1), (0.5, "b", 2), (1, "a", 4), (1.5, "a", 8), (3, None, 0), (50_000, "a", 16), (90_000, "b", 3), (140_000, "a", 5)]]
    whole = _run_in_parts(spark, [orders])
    assert whole == ({("a", "2018-11-26"): 39, ("b", "2018-11-26"): 2, ("a", "2018-11-28"): 5, ("b", "2018-11-27"): 3}, 1)
    assert _run_in_parts(spark, [orders[:3], orders[3:4], orders[4:6], orders[6:]]) == whole


def test_late_records_count_and_never_reset_a_total(spark):
    at = dt.datetime(2018, 11, 27, 10)
    late = at - dt.timedelta(hours=30)
    totals, rejected = _run_in_parts(spark, [[(at, "x", 5)], [(at + dt.timedelta(hours=9), "y", 1)],
                                             [(late, "x", 1), (late, None, 0), (late, "z", 2)],
                                             [(at + dt.timedelta(hours=10), "x", 1)]])
    assert totals[("x", "2018-11-27")] == 7 and totals[("z", "2018-11-26")] == 2
    assert rejected == 1


def test_tables_of_part_files_stream_like_single_files(spark, data_dir):
    from tallystream.plans import jobs

    work = tempfile.mkdtemp(prefix="part-files-")
    for name in ("order_log", "message_log", "line_files", "total_store", "start_offsets"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{work}/{name}.parquet")
    for job in (jobs.product_totals_job, jobs.topic_word_count_job, jobs.line_word_count_job, jobs.line_source):
        single, parts = (sorted(map(tuple, job(spark, d).collect())) for d in (f"{data_dir}/sf0.001", work))
        assert single == parts and single
