"""Jobs give the same rows as the table forms of the same rules."""

from pyspark.sql import functions as F

import datetime as dt
import json

from brute import _as_text, _number, carry_totals
from compare import as_bag, diff
from tallystream.operators import totals as TT
from tallystream.operators import words as W
from tallystream.plans import jobs, orders, store, words


def test_streaming_totals_equal_table_forms(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    seeded = as_bag(jobs.product_totals_job(spark, tables).collect())
    want = as_bag(TT.last_total_per_date(orders.seeded_expiring_totals(spark, tables)).select(
        "product_id", "record_date", "total_count", "updated_at").collect())
    assert seeded == want, diff(seeded, want)
    unseeded = as_bag(jobs.unseeded_totals_job(spark, tables).collect())
    want = as_bag(TT.last_total_per_date(orders.expiring_totals(spark, tables)).select(
        "product_id", "record_date", "total_count", "updated_at").collect())
    assert unseeded == want, diff(unseeded, want)


def test_topic_word_count_job_equals_table_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = as_bag(jobs.topic_word_count_job(spark, tables).collect())
    selected = W.record_batches(words.topic_from_offsets(spark, tables))
    want = as_bag(W.word_counts(W.tokenize_trimmed(selected, keep=["batch_ts"]),
                                ["batch_ts"]).collect())
    assert got == want, diff(got, want)


def test_order_ingest_accounts_for_every_record(spark, data_dir):
    tables = f"{data_dir}/odd"
    valid = jobs.order_ingest_job(spark, tables)
    assert as_bag(valid.collect()) == as_bag(orders.decode_orders(spark, tables).collect())
    rejected = orders.rejected_orders(spark, tables)
    records = spark.read.parquet(f"{tables}/order_log.parquet").select(
        "topic", "partition", "offset").distinct()
    keys = valid.select("topic", "partition", "offset").unionByName(
        rejected.select("topic", "partition", "offset"))
    assert keys.count() == records.count()
    assert keys.distinct().count() == records.count()
    audit = orders.decode_audit(spark, tables).agg(
        F.sum("records"), F.sum("valid_orders"), F.sum("rejected")).first()
    assert tuple(audit) == (records.count(), valid.count(), rejected.count())


def _readable_order(value):
    """(product, quantity) of a payload that gives both, whatever else is in it."""
    try:
        text = value.decode().lstrip(" \t\r\n")
        found, _ = json.JSONDecoder().raw_decode(text)
    except (AttributeError, ValueError):
        return None
    if not isinstance(found, dict) or found.get("productId") is None:
        return None
    raw = _as_text(found.get("prodNum"))
    number = 0 if raw is None else _number(raw)
    return None if number is None or not -2147483649 < number < 2147483648 else (_as_text(found["productId"]), int(number))


def test_replayed_quarantine_changes_the_right_totals(spark, data_dir):
    tables = f"{data_dir}/odd"
    sums = {}
    for r in spark.read.parquet(f"{tables}/order_log.parquet").select(
            "topic", "partition", "offset", "value", F.unix_seconds("timestamp").alias("at")).distinct().collect():
        order = _readable_order(None if r.value is None else bytes(r.value))
        if order:
            key = (r["at"] // 2 * 2, order[0])
            sums[key] = sums.get(key, 0) + order[1]
    seeds = {r.product_id: r.total_count for r in store.seed_for_day(spark, tables).collect()}
    emitted = carry_totals([(at, p, q) for (at, p), q in sums.items()], seeds=seeds, idle=86_400)[0]
    last = {}
    for at, product, total in sorted(emitted):
        last[product, at // 86_400] = total
    old = {(r.product_id, r.record_date): r.total_count for r in jobs.product_totals_backfill(spark, tables).collect()}
    new = {(p, dt.datetime.fromtimestamp(d * 86_400, dt.timezone.utc).strftime("%Y-%m-%d")): t for (p, d), t in last.items()}
    want = {(*k, old.get(k), t) for k, t in new.items() if old.get(k) != t}
    assert {tuple(r) for r in jobs.quarantine_replay_job(spark, tables).collect()} == want and want


def test_store_sales_add_up_valid_orders(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    want = {}
    for r in orders.decode_orders(spark, tables).collect():
        if r.store_id is not None:
            row = want.setdefault((r.store_id, r.record_ts.strftime("%Y-%m-%d")), [0, 0, 0.0, r.record_ts])
            row[0] += 1
            row[1] += r.prod_num
            row[2] += r.prod_fee
            row[3] = max(row[3], r.record_ts)
    found = {(r.store_id, r.record_date): r for r in jobs.store_sales_job(spark, tables).collect()}
    assert found.keys() == want.keys()
    for key, (count, quantity, fees, at) in want.items():
        r = found[key]
        assert (r.orders, r.quantity, round(r.fee_total - fees, 6)) == (count, quantity, 0)
        assert r.updated_at == at.replace(second=at.second // 2 * 2, microsecond=0)
