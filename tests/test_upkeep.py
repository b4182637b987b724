"""Repair, recovery, cleaning and masking jobs against plain versions of their rules."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import as_bag, diff
from tallystream.operators import baskets
from tallystream.operators.decode import decode_audit, decode_orders
from tallystream.operators.masking import mask_orders
from tallystream.operators.repair import repair_store, whole_number, written_date
from tallystream.operators.store import coerce_store_rows, rejected_store_rows, store_key_conflicts
from tallystream.plans import jobs, orders, store, upkeep
from tallystream.sources.store import STORE_SCHEMA, read_store
from tallystream.sources.topics import read_records
from tallystream.streaming import jobs as J

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


# ------------------------------------------------------------------- baskets

def plain_pairs(rows):
    baskets_of, buyers = defaultdict(set), defaultdict(set)
    for customer, product, quantity in rows:
        if customer is not None and product is not None and quantity > 0:
            baskets_of[customer].add(product)
            buyers[product].add(customer)
    both = Counter(pair for products in baskets_of.values() for pair in combinations(sorted(products), 2))
    return Counter((a, b, n, len(buyers[a]), len(buyers[b])) for (a, b), n in both.items())


def test_products_bought_together(spark, tables):
    rows = [(r.customer_id, r.product_id, r.prod_num) for r in orders.decode_orders(spark, tables).collect()]
    assert as_bag(orders.bought_together(spark, tables).collect()) == plain_pairs(rows)


def test_busy_customers_are_paired_block_by_block(spark):
    rows = [("busy", f"p{i:02}", 1) for i in range(40)] + [("other", "p03", 2), ("other", "p17", 1), ("other", "p17", 1), ("back", "p01", -1)]
    frame = spark.createDataFrame(rows + [(None, "p01", 1), ("one", "é", 1)], "customer_id string, product_id string, prod_num int")
    assert as_bag(baskets.bought_together(frame, block=3).collect()) == plain_pairs(rows + [("one", "é", 1)])
    assert baskets.bought_together(frame.limit(0)).count() == 0


# ---------------------------------------------------------------- clean topic

def test_every_valid_order_is_published_once(spark, tables):
    valid = orders.decode_orders(spark, tables).select("topic", "partition", "offset")
    records = read_records(spark, f"{tables}/order_log.parquet").join(valid, ["topic", "partition", "offset"], "left_semi")
    want = Counter(value for _, _, value in {(r.topic, r.partition, bytes(r.value)) for r in records.collect()})
    found = upkeep.clean_orders_job(spark, tables).collect()
    assert Counter(bytes(r.value) for r in found) == want
    assert {(r.topic, r.key) for r in found} == {("orders-clean", None)}
    assert len({(r.partition, r.offset) for r in found}) == len(found)


# -------------------------------------------------------------------- masking

def test_masked_archive_decodes_alike(spark, tables, tmp_path):
    records = read_records(spark, f"{tables}/order_log.parquet")
    mask_orders(records, b"made up for this test").write.parquet(f"{tmp_path}/copy")
    copy = read_records(spark, f"{tmp_path}/copy")
    plain = {(r.topic, r.partition, r.offset): r for r in decode_orders(records).collect()}
    masked = {(r.topic, r.partition, r.offset): r for r in decode_orders(copy).collect()}
    assert plain.keys() == masked.keys()
    tokens = {"customer_id": {}, "staff_id": {}}
    for place, row in plain.items():
        for name, value in row.asDict().items():
            if name in tokens:
                assert tokens[name].setdefault(value, masked[place][name]) == masked[place][name]
            else:
                assert value == masked[place][name]
    for known in tokens.values():
        assert known.pop(None, None) is None and len(set(known.values())) == len(known)
        assert all(len(token) == 32 and token not in known for token in known.values())
    columns = ["topic", "partition", "records", "valid_orders", "rejected"]
    assert as_bag(decode_audit(copy).select(columns).collect()) == as_bag(decode_audit(records).select(columns).collect())
    # Record keys are customers, and rejected records keep nothing.
    keys = {bytes(r.key).decode() for r in records.where("key IS NOT NULL").select("key").distinct().collect()}
    copied = {bytes(r.key).decode() for r in copy.where("key IS NOT NULL").select("key").distinct().collect()}
    assert len(keys) == len(copied) and all(tokens["customer_id"].get(k, "") in copied | {""} for k in keys)
    left = copy.join(decode_orders(copy), ["topic", "partition", "offset"], "left_anti").select("value").distinct().collect()
    assert all(not r.value for r in left)


def test_secret_decides_the_tokens_and_late_years_stay(spark):
    payload = b'{"productId":"p","customerId":"c","timestamp":"9999-12-31 23:59:59"}'
    record = spark.createDataFrame([(b"c", payload, "orders", 0, 1, dt.datetime(2025, 3, 3), 0)],
                                   "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    one, again, other = (mask_orders(record, secret) for secret in (b"pepper", b"pepper", b"salt"))
    assert bytes(one.first().value) == bytes(again.first().value) != bytes(other.first().value)
    assert "pepper" not in one._jdf.queryExecution().toString()
    seconds = F.unix_seconds("order_ts")
    assert decode_orders(one).select(seconds).first()[0] == decode_orders(record).select(seconds).first()[0]


# --------------------------------------------------------------------- repair

def plain_count(text):
    text = text.strip(" ")
    if not text or any(c not in "0123456789+-.eE" for c in text) or text.lstrip("+-")[:1] == ".":
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    return int(value) if value == value.to_integral_value() and -(2**63) <= value < 2**63 else None


def plain_day(text):
    for form in ("%Y-%m-%d", "%Y/%m/%d"):
        try:
            day = dt.datetime.strptime(text, form)
        except ValueError:
            continue
        return day.strftime("%Y-%m-%d") if day.strftime(form) == text else None
    return None


def test_counts_and_days_are_read_exactly(spark):
    counts = [" 12", "12.0", "12e3", "-12", "+7", "0", "-0", "000", "0e99999999999", "1.50e1", "1.5", "100e-2", "10e-2", "9223372036854775807",
              "9223372036854775807.0", "9223372036854775808", "-9223372036854775808", "922337203685477580.7e1", "1e18", "1e19", "\t1", "1 2", ".5", "", "x", "1e", "--1", "0012e1"]
    frame = spark.createDataFrame([(c,) for c in counts], "c string")
    assert [(r.c, r.n) for r in frame.select("c", whole_number(F.col("c")).alias("n")).collect()] == [(c, plain_count(c)) for c in counts]
    days = ["2025-03-01", "2025/03/01", "2025-02-29", "2024/02/29", "2025-03/01", "2025-3-1", " 2025-03-01", "0000-01-01", "2025-13-01", ""]
    frame = spark.createDataFrame([(d,) for d in days], "d string")
    assert [(r.d, r.x) for r in frame.select("d", written_date(F.col("d")).alias("x")).collect()] == [(d, plain_day(d)) for d in days]


def test_repaired_store_has_one_document_for_each_key(spark, tables):
    documents = spark.read.parquet(f"{tables}/total_store.parquet").collect()
    held = defaultdict(list)
    for r in documents:
        if None not in (r.product_id, r.total_count, r.updated_at, r.record_date):
            count, day = plain_count(r.total_count), plain_day(r.record_date)
            if count is not None and day is not None:
                held[r.product_id, day].append((r.updated_at, r.doc_id, count))
    want = Counter()
    for (product, day), rows in held.items():
        last = [row for row in rows if row[0] == max(rows)[0]]
        if len({count for _, _, count in last}) == 1:
            want[min(doc for _, doc, _ in last), product, last[0][2], last[0][0], day] += 1
    found = as_bag(upkeep.store_repair_job(spark, tables).collect())
    assert found == want, diff(found, want)


def test_repair_sets_every_other_document_aside(spark, tmp_path):
    early, late = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    rows = [("a", "p", "12.0", early, "2025/03/01"), ("b", "p", "13", late, "2025-03-01"), ("c", "p", " 13", late, "2025/03/01"),
            ("d", "q", "1", late, "2025-03-01"), ("e", "q", "2", late, "2025-03-01"), ("f", "r", "x", late, "2025-03-01"),
            ("g", "r", "1", late, "1 March"), ("h", None, "1", late, "2025-03-01")]
    documents = spark.createDataFrame(rows, STORE_SCHEMA)
    upkeep.run_store_repair(documents, f"{tmp_path}/store", f"{tmp_path}/aside")
    repaired, aside = read_store(spark, f"{tmp_path}/store"), spark.read.parquet(f"{tmp_path}/aside")
    assert [tuple(r) for r in repaired.collect()] == [("b", "p", "13", late, "2025-03-01")]
    assert {r.doc_id: r.reason for r in aside.collect()} == {
        "a": "outdated", "c": "repeated", "d": "disagreeing", "e": "disagreeing", "f": "unreadable_count", "g": "unreadable_date", "h": "incomplete"}
    assert as_bag(aside.drop("reason").collect()) == as_bag(r for r in rows if r[0] != "b")
    assert rejected_store_rows(repaired).count() == store_key_conflicts(repaired).count() == 0
    assert as_bag(repair_store(repaired).collect()) == Counter([(*repaired.first(), None)])


# ------------------------------------------------------------------- recovery

def plain_recovery(sums, typed):
    latest = {}
    for r in typed:
        known = latest.setdefault(r.product_id, (r.updated_at, set()))
        if r.updated_at > known[0]:
            known = latest[r.product_id] = (r.updated_at, set())
        if r.updated_at == known[0]:
            known[1].add(r.total_count)
    state = {p: (counts.copy().pop(), at) for p, (at, counts) in latest.items() if len(counts) == 1}
    restored, out = {p: at for p, (_, at) in state.items()}, {}
    for r in sorted(sums, key=lambda r: r.batch_ts):
        if r.product_id in restored and r.batch_ts <= restored[r.product_id]:
            continue
        total, at = state.get(r.product_id, (0, r.batch_ts))
        total = r.quantity + (0 if r.batch_ts - at > dt.timedelta(days=1) else total)
        state[r.product_id] = total, r.batch_ts
        out[r.product_id, r.batch_ts.strftime("%Y-%m-%d")] = total, r.batch_ts
    return Counter((*key, *value) for key, value in out.items())


def test_recovered_totals_go_on_from_the_stored_ones(spark, tables):
    want = plain_recovery(orders.batch_product_sums(spark, tables).where("batch_ts IS NOT NULL").collect(), store.coerce_store_rows(spark, tables).collect())
    found = as_bag(upkeep.totals_recovery_job(spark, tables).collect())
    assert found == want, diff(found, want)


def test_recovering_again_changes_nothing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    plan = jobs.new_totals_plan(spark, tables, "recovery-test")
    stream = jobs.archived_topic_stream(spark, tables, "order_log", orders.ORDER_TOPICS)
    before = as_bag(coerce_store_rows(read_store(spark, plan.store)).select("doc_id", "product_id", "record_date").collect())
    J.run_totals_recovery(spark, stream, plan)
    after = as_bag(read_store(spark, plan.store).collect())
    assert not before - as_bag((r.doc_id, r.product_id, r.record_date) for r in read_store(spark, plan.store).collect())
    J.run_totals_recovery(spark, stream, J.TotalsJobPlan(f"{plan.job_dir}-again", plan.store))
    assert as_bag(read_store(spark, plan.store).collect()) == after
