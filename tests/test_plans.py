"""Physical plans: no Python in table plans, pruned store scans, pushed filters."""

import os
import tempfile

from tallystream.operators import store as S
from tallystream.plans import orders, words
from tallystream.sinks.store import write_store
from tallystream.sources.store import read_store, store_filter


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_plans_stay_in_the_jvm(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (orders.decode_orders(spark, tables), orders.batch_product_sums(spark, tables),
               words.batch_word_counts(spark, tables), words.tokenize_lines(spark, tables)):
        text = _plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_store_scan_for_one_day_prunes_partitions(spark, data_dir):
    work = tempfile.mkdtemp(prefix="plan-", dir=os.environ.get("TMPDIR", "/tmp"))
    write_store(read_store(spark, f"{data_dir}/sf0.001/total_store.parquet"), f"{work}/store")
    one_day = read_store(spark, f"{work}/store", days=["2025-03-03"])
    scan = S.scan_store(one_day, store_filter("record_date", "2025-03-03"))
    text = _plan(scan)
    assert "PartitionFilters: [isnotnull(stored_day#" in text and "= d2025-03-03)" in text
    assert scan.count() > 0


def test_topic_filter_reaches_the_scan(spark, data_dir):
    text = _plan(orders.topic_source(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [In(topic" in text
