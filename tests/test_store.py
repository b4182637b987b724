"""Stored totals: coercion, keyed upsert and append on a small made-up store."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallystream.operators import store as S
from tallystream.sinks.store import append_store, upsert_store, write_store
from tallystream.sources.store import STORE_SCHEMA, read_store

T1 = dt.datetime(2018, 11, 26, 8, 0)
T2 = dt.datetime(2018, 11, 27, 9, 0)

DOCS = [
    ("d1", "a", "10", T1, "2018-11-26"),
    ("d2", "c", "5", T1, "2018-11-26"),
    ("d3", "b", "99", T1, "2018-11-25"),
    ("d4", "a", "12.0", T1, "2018-11-26"),
    ("d5", None, "7", T1, "2018-11-26"),
    ("d6", "e", " 12", None, "2018-11-26"),
    ("d7", "f", "-3", T1, "2018/11/26"),
    ("d8", "g", "99999999999999999999", T1, "2018-11-26"),
    ("d9", "h", "+4", T1, None),
]
UPDATES = [("a", "2018-11-26", 19, T2), ("b", "2018-11-26", 1, T2), ("a", "2018-11-27", -18, T2)]


def _store(spark):
    return spark.createDataFrame(DOCS, STORE_SCHEMA)


def _updates(spark):
    return spark.createDataFrame(
        UPDATES, "product_id string, record_date string, total_count long, updated_at timestamp")


def test_coercion_splits_documents(spark):
    typed = {r.doc_id: r.total_count for r in S.coerce_store_rows(_store(spark)).collect()}
    assert typed == {"d1": 10, "d2": 5, "d3": 99, "d7": -3}
    rejected = {r.doc_id for r in S.rejected_store_rows(_store(spark)).collect()}
    assert rejected == {"d4", "d5", "d6", "d8", "d9"}


def test_seed_leaves_out_ambiguous_products(spark):
    docs = DOCS + [("d10", "c", "6", T1, "2018-11-26")]
    seeds = S.seed_for_day(S.coerce_store_rows(spark.createDataFrame(docs, STORE_SCHEMA)),
                           "2018-11-26")
    assert sorted(map(tuple, seeds.collect())) == [("a", 10)]


def test_key_conflicts_sort_counts_nulls_last(spark):
    docs = DOCS + [("d11", "a", None, T1, "2018-11-26")]
    rows = S.store_key_conflicts(spark.createDataFrame(docs, STORE_SCHEMA)).collect()
    assert [(r.product_id, r.record_date, r.copies, r.counts) for r in rows] == [
        ("a", "2018-11-26", 3, ["10", "12.0", None])]


def test_upsert_overwrites_inserts_and_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    path = f"{work}/store"
    write_store(_store(spark), path)
    upsert_store(spark, path, _updates(spark), f"{work}/staging1")
    first = sorted(map(tuple, read_store(spark, path).collect()), key=str)
    upsert_store(spark, path, _updates(spark), f"{work}/staging2")
    second = sorted(map(tuple, read_store(spark, path).collect()), key=str)
    assert first == second
    by_id = {r[0]: r for r in first}
    assert by_id["d1"][1:] == ("a", "19", T2, "2018-11-26")
    assert by_id["d4"][1:] == ("a", "19", T2, "2018-11-26")
    for untouched in ("d2", "d3", "d5", "d6", "d7", "d8", "d9"):
        assert by_id[untouched] == next(d for d in DOCS if d[0] == untouched)
    new = [r for r in first if r[0] not in {d[0] for d in DOCS}]
    assert sorted(r[1:] for r in new) == [("a", "-18", T2, "2018-11-27"),
                                          ("b", "1", T2, "2018-11-26")]
    assert all(len(r[0]) == 24 for r in new)


def test_append_adds_new_documents(spark):
    work = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    path = f"{work}/store"
    write_store(_store(spark), path)
    append_store(path, _updates(spark))
    append_store(path, _updates(spark))
    rows = read_store(spark, path).collect()
    assert len(rows) == len(DOCS) + 2 * len(UPDATES)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_totals_diff_statuses(spark):
    typed = S.coerce_store_rows(spark.createDataFrame(DOCS + [
        ("d10", "c", "5", T1, "2018-11-26"), ("d11", "k", "3", T1, "2018-11-26"),
        ("d12", "m", "1", T1, "2018-11-20")], STORE_SCHEMA))
    implied = spark.createDataFrame(
        [("a", "2018-11-26", 10, T2), ("c", "2018-11-26", 5, T2), ("k", "2018-11-26", 4, T2),
         ("n", "2018-11-26", 2, T2)],
        "product_id string, record_date string, total_count long, updated_at timestamp")
    got = {(r.product_id, r.record_date): (r.status, r.stored_total, r.difference)
           for r in S.totals_diff(typed, implied).collect()}
    assert got == {
        ("a", "2018-11-26"): ("match", 10, 0),
        ("c", "2018-11-26"): ("ambiguous", None, None),
        ("k", "2018-11-26"): ("differs", 3, 1),
        ("n", "2018-11-26"): ("missing", None, None),
    }


def test_empty_and_odd_dates_stay_as_they_are(spark):
    work = tempfile.mkdtemp(prefix="odd-dates-")
    odd = [(f"o{i}", "p", "1", None, day) for i, day in enumerate(["", " ", "2025/03/01", None, "a=b"])]
    store = _store(spark).union(spark.createDataFrame(odd, _store(spark).schema))
    write_store(store, f"{work}/store")
    upsert_store(spark, f"{work}/store", _updates(spark), f"{work}/staging")
    kept = read_store(spark, f"{work}/store").where("doc_id LIKE 'o%'").collect()
    assert sorted(map(tuple, kept)) == odd


def test_upsert_stopped_while_it_replaces_days_loses_nothing(spark, monkeypatch):
    from tallystream.sinks import store as sink

    work = tempfile.mkdtemp(prefix="stopped-upsert-")
    write_store(_store(spark), f"{work}/store")
    write_store(_store(spark), f"{work}/expected")
    upsert_store(spark, f"{work}/expected", _updates(spark), f"{work}/staging1")

    upsert_store(spark, f"{work}/store", _updates(spark), f"{work}/staging2")
    real = sink.commit_row

    def stop(*args):
        real(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sink, "commit_row", stop)
    with pytest.raises(RuntimeError):
        sink.merge_changes(spark, f"{work}/store")
    monkeypatch.undo()
    # The stop came when a day that the updates touch was gone already.
    os.rename(f"{work}/store/stored_day=d2018-11-26", f"{work}/taken-away")
    upsert_store(spark, f"{work}/store", _updates(spark), f"{work}/staging2")
    stored, expected = (sorted(map(tuple, read_store(spark, f"{work}/{n}").collect()), key=str) for n in ("store", "expected"))
    assert stored == expected


def test_upsert_by_other_keys_and_fields(spark):
    from pyspark.sql import types as T

    from tallystream.sources.store import StoreLayout

    layout = StoreLayout(T.StructType.fromDDL("shop string, day string, orders long, note string"), ("shop", "day"),
                         ("orders",), day="day")
    work = tempfile.mkdtemp(prefix="own-store-")
    write_store(spark.createDataFrame([("s", "d1", 1, "kept"), ("t", "d1", 2, "same")], layout.schema), f"{work}/store",
                layout=layout)
    updates = spark.createDataFrame([("s", "d1", 5), ("s", "d2", 7)], "shop string, day string, orders int")
    upsert_store(spark, f"{work}/store", updates, f"{work}/staging", layout)
    assert sorted(map(tuple, read_store(spark, f"{work}/store", layout).collect())) == [
        ("s", "d1", 5, "kept"), ("s", "d2", 7, None), ("t", "d1", 2, "same")]


def _update(product, count, day="2025-03-03", hour=1):
    return (product, day, count, dt.datetime(2025, 3, 3, hour))


UPDATE = "product_id string, record_date string, total_count long, updated_at timestamp"


def _totals(store):
    return {(r.product_id, r.record_date): r.total_count for r in store.collect()}


def test_an_upsert_writes_its_updates_alone_until_changes_are_merged(spark, tmp_path, monkeypatch):
    from tallystream.sinks import store as sink

    monkeypatch.setattr(sink, "UPSERTS", 3)
    path, days = f"{tmp_path}/store", ["2025-03-01", "2025-03-02", "2025-03-03"]
    rows = [(f"{d}{i}", f"p{i}", "1", dt.datetime(2025, 3, 1), d) for d in days for i in range(50)]
    sink.write_store(spark.createDataFrame(rows + [("odd", None, "x", None, None)], STORE_SCHEMA), path)
    expected = _totals(read_store(spark, path))
    documents = set(str(p) for p in (tmp_path / "store").glob("stored_day=*/*.parquet"))
    for number in range(9):
        updates = [_update("p1", number), _update(f"new{number % 4}", number, days[number % 2])]
        for _ in range(2):  # the second is a replay
            sink.upsert_store(spark, path, spark.createDataFrame(updates, UPDATE), f"trigger-{number}")
        expected |= {u[:2]: str(u[2]) for u in updates}
        store = read_store(spark, path)
        assert _totals(store) == expected and store.count() == len(expected)
        if number == 2:
            assert set(str(p) for p in (tmp_path / "store").glob("stored_day=*/*.parquet")) == documents
    assert _totals(read_store(spark, path, days=days[2:])) == {k: v for k, v in expected.items() if k[1] == days[2]}
    assert set(str(p) for p in (tmp_path / "store").glob("stored_day=*/*.parquet")) != documents
    ids = {(r.product_id, r.record_date): r.doc_id for r in read_store(spark, path).collect()}
    assert ids["p1", days[2]] == f"{days[2]}1"


def test_a_merge_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    from tallystream.sinks import store as sink

    path = f"{tmp_path}/store"
    sink.write_store(spark.createDataFrame([("a", "p", "1", dt.datetime(2025, 3, 1), "2025-03-03")], STORE_SCHEMA), path)
    sink.upsert_store(spark, path, spark.createDataFrame([_update("p", 2), _update("q", 3)], UPDATE), "one")

    def stop(*_):
        raise RuntimeError("stopped before the log has the merge")

    with monkeypatch.context() as patched:
        patched.setattr(sink, "_log", stop)
        with pytest.raises(RuntimeError):
            sink.merge_changes(spark, path)
    merged = {("p", "2025-03-03"): "2", ("q", "2025-03-03"): "3"}
    assert _totals(read_store(spark, path)) == merged
    sink.merge_changes(spark, path)
    assert _totals(read_store(spark, path)) == merged and read_store(spark, path).count() == 2


def test_a_scan_of_one_product_skips_most_row_groups(spark, tmp_path):
    from dataclasses import replace

    from tallystream.sinks import store as sink
    from tallystream.sources.store import TOTALS

    rows = spark.range(200_000).select(
        F.sha1(F.col("id").cast("string")).substr(1, 24).alias("doc_id"), F.concat(F.lit("p"), F.col("id")).alias("product_id"),
        F.col("id").cast("string").alias("total_count"), F.lit(dt.datetime(2025, 3, 3)).alias("updated_at"), F.lit("2025-03-03").alias("record_date"))
    small = replace(TOTALS, options={"parquet.block.size": "262144"})
    sink.write_store(rows.coalesce(1), f"{tmp_path}/store", layout=small)
    found = read_store(spark, f"{tmp_path}/store").where("product_id = 'p77777'")
    assert [r.total_count for r in found.collect()] == ["77777"]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


def test_a_replayed_trigger_appends_nothing_twice(spark, tmp_path, monkeypatch):
    from tallystream.sinks import store as sink

    path, job = f"{tmp_path}/store", f"{tmp_path}/job"
    sink.write_store(spark.createDataFrame([], STORE_SCHEMA), path)
    rows = spark.createDataFrame([_update("p", 1), _update("q", 2)], UPDATE)
    sink.append_trigger(path, rows, job, 0)
    sink.append_trigger(path, rows, job, 0)
    assert read_store(spark, path).count() == 2
    commits = []

    def stop_when_done(row, folder):
        commits.append(folder)
        if folder.endswith("done"):
            raise RuntimeError("stopped after the documents were appended")
        commit(row, folder)

    commit = sink.commit_row
    with monkeypatch.context() as patched:
        patched.setattr(sink, "commit_row", stop_when_done)
        with pytest.raises(RuntimeError):
            sink.append_trigger(path, rows, job, 1)
    sink.append_trigger(path, rows, job, 1)
    assert len(commits) == 2 and read_store(spark, path).count() == 4
