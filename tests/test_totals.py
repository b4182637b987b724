"""Running totals: a hand-worked scenario and whole-table brute-force checks."""

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import carry_totals, decode_order
from compare import as_bag, diff
from tallystream.operators import totals as TT
from tallystream.plans import orders

H = 3600
T0 = dt.datetime(2018, 11, 26, 10, 0)

# batch time, product, quantity: orders of four batches, as sums per batch.
SCENARIO = [
    (T0, "a", 5), (T0, "b", 1),
    (dt.datetime(2018, 11, 26, 23, 0), "a", 4),
    (dt.datetime(2018, 11, 27, 1, 0), "a", -1),
    (dt.datetime(2018, 11, 28, 12, 0), "b", 7),
]
SEEDS = [("a", 10), ("c", 5)]


def _sums(spark, rows):
    return spark.createDataFrame(rows, "batch_ts timestamp, product_id string, quantity long")


def _seeds(spark, rows):
    return spark.createDataFrame(rows, "product_id string, total_count long")


def _rows(df):
    return sorted((r.batch_ts, r.product_id, r.total_count) for r in df.collect())


@pytest.mark.parametrize("bucket", [3600, 7200, 86_400, 10 * 86_400])
def test_bucket_width_does_not_change_results(spark, bucket):
    rows = [(T0 + dt.timedelta(hours=h), p, q) for h, p, q in [
        (0, "a", 1), (1, "a", 2), (3, "a", -5), (30, "a", 4), (31, "b", 1), (56, "a", 1),
        (57, "a", 0), (80, "a", 2), (105, "b", 3), (106, "b", 1), (130, "a", 9)]]
    seeds = [("a", 100), ("b", 7), ("z", 1)]
    got = TT.carry_totals(_sums(spark, rows), idle_seconds=86_400, seeds=_seeds(spark, seeds),
                          bucket_seconds=bucket, diagnostics=True)
    secs = [(int((b - T0).total_seconds()), p, q) for b, p, q in rows]
    want, drops = carry_totals(secs, dict(seeds), idle=86_400, start=0)
    assert sorted((int((r.batch_ts - T0).total_seconds()), r.product_id, r.total_count)
                  for r in got.collect()) == sorted(want)
    got_drops = sorted((r.product_id, int((r.batch_ts - T0).total_seconds()),
                        int((r.idle_since - T0).total_seconds()), r.dropped_total)
                       for r in got.where("idle_since is not null").collect())
    assert got_drops == sorted(drops)


def test_running_totals_never_reset(spark):
    got = _rows(TT.running_totals(_sums(spark, SCENARIO)))
    assert [(p, t) for _, p, t in got] == [("a", 5), ("b", 1), ("a", 9), ("a", 8), ("b", 8)]


def test_seeded_totals_add_the_seed_once(spark):
    got = _rows(TT.seeded_totals(_sums(spark, SCENARIO), _seeds(spark, SEEDS)))
    assert [(p, t) for _, p, t in got] == [("a", 15), ("b", 1), ("a", 19), ("a", 18), ("b", 8)]


def test_seeded_expiring_totals_restart_after_idle(spark):
    got = _rows(TT.seeded_expiring_totals(_sums(spark, SCENARIO), _seeds(spark, SEEDS)))
    assert [(p, t) for _, p, t in got] == [("a", 15), ("b", 1), ("a", 19), ("a", 18), ("b", 7)]
    drops = TT.state_expiries(_sums(spark, SCENARIO), _seeds(spark, SEEDS)).collect()
    assert [(r.product_id, r.batch_ts, r.idle_since, r.dropped_total) for r in drops] == [
        ("b", dt.datetime(2018, 11, 28, 12, 0), T0, 1)]


def test_exact_idle_limit_keeps_the_total(spark):
    rows = [(T0, "a", 1), (T0 + dt.timedelta(seconds=86_400), "a", 1),
            (T0 + dt.timedelta(seconds=2 * 86_400 + 1), "a", 1)]
    got = _rows(TT.expiring_totals(_sums(spark, rows)))
    assert [t for _, _, t in got] == [1, 2, 1]


def test_seed_expires_when_first_batch_is_late(spark):
    rows = [(T0, "x", 1), (T0 + dt.timedelta(hours=30), "a", 2)]
    got = _rows(TT.seeded_expiring_totals(_sums(spark, rows), _seeds(spark, [("a", 10)])))
    assert [(p, t) for _, p, t in got] == [("x", 1), ("a", 2)]
    drops = TT.state_expiries(_sums(spark, rows), _seeds(spark, [("a", 10)])).collect()
    assert [(r.product_id, r.idle_since, r.dropped_total) for r in drops] == [("a", T0, 10)]


def test_last_total_per_date_carries_over_midnight(spark):
    totals = spark.createDataFrame(
        [(dt.datetime(2018, 11, 26, 23, 59, 58), "a", 5), (dt.datetime(2018, 11, 27, 0, 0), "a", 7),
         (dt.datetime(2018, 11, 26, 10, 0), "a", 2)],
        "batch_ts timestamp, product_id string, total_count long")
    got = sorted(map(tuple, TT.last_total_per_date(totals).collect()))
    assert got == [("a", "2018-11-26", 5, dt.datetime(2018, 11, 26, 23, 59, 58)),
                   ("a", "2018-11-27", 7, dt.datetime(2018, 11, 27, 0, 0))]


def _brute_sums(path):
    """Batch sums from the raw table with the plain-Python decoder."""
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    sums = defaultdict(int)
    for r in seen.values():
        order = decode_order(r["value"])
        if order is None:
            continue
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        us = (r["timestamp"] - epoch) // dt.timedelta(microseconds=1)
        batch = us - us % 2_000_000
        sums[(batch, order["product_id"])] += order["prod_num"]
    return sums


def _brute_seeds(path, day):
    rows = defaultdict(list)
    for r in pq.read_table(path).to_pylist():
        if None in (r["product_id"], r["total_count"], r["updated_at"], r["record_date"]):
            continue
        if not re.fullmatch(r"[+-]?[0-9]+", r["total_count"]):
            continue
        n = int(r["total_count"])
        if not -2**63 <= n < 2**63:
            continue
        if r["record_date"] == day:
            rows[r["product_id"]].append(n)
    return {p: v[0] for p, v in rows.items() if len(v) == 1}


def _ts(us):
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seeded_expiring_totals_match_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    sums = _brute_sums(f"{tables}/order_log.parquet")
    first = min(r["timestamp"] for r in pq.read_table(f"{tables}/order_log.parquet").to_pylist())
    seeds = _brute_seeds(f"{tables}/total_store.parquet",
                         first.astimezone(dt.timezone.utc).strftime("%Y-%m-%d"))
    rows = [(b, p, q) for (b, p), q in sums.items()]
    out, drops = carry_totals(rows, seeds, idle=86_400 * 1_000_000)
    want = as_bag((_ts(b), p, t) for b, p, t in out)
    got = as_bag(orders.seeded_expiring_totals(spark, tables).collect())
    assert got == want, diff(got, want)
    want_drops = as_bag((p, _ts(b), _ts(last), total) for p, b, last, total in drops)
    got_drops = as_bag(orders.state_expiries(spark, tables).collect())
    assert got_drops == want_drops, diff(got_drops, want_drops)
    plain, _ = carry_totals(rows)
    assert as_bag(orders.running_totals(spark, tables).collect()) == \
        as_bag((_ts(b), p, t) for b, p, t in plain)
    sums_got = as_bag((r.batch_ts, r.product_id, r.quantity)
                      for r in orders.batch_product_sums(spark, tables).collect())
    assert sums_got == as_bag((_ts(b), p, q) for (b, p), q in sums.items())


def test_orders_of_the_last_day_that_texts_can_order_are_not_late(spark):
    from tallystream.operators.totals import order_day_close

    rows = [("p", 2, dt.datetime(9999, 12, 31, 12), dt.datetime(2025, 3, 3, 10)), ("p", 1, dt.datetime(2025, 3, 3, 10), dt.datetime(2025, 3, 4, 0))]
    orders = spark.createDataFrame(rows, "product_id string, prod_num int, order_ts timestamp, record_ts timestamp")
    beyond = orders.withColumn("order_ts", F.expr("IF(prod_num = 2, order_ts + INTERVAL 1 DAY, order_ts)"))
    assert sorted(map(tuple, order_day_close(beyond).collect())) == [("p", "10000-01-01", 2, 0, 0), ("p", "2025-03-03", 0, 1, 1)]
