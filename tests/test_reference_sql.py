"""Each query with a DuckDB statement returns the same rows as that statement."""

import duckdb
import pytest

from compare import as_bag, diff
from tallystream.plans import jobs, orders, shared, store, words
from tallystream.plans.reference_sql import reference_sql

QUERIES = {
    "topic_source": orders.topic_source,
    "union_streams": orders.union_streams,
    "topic_offset_ranges": orders.topic_offset_ranges,
    "topic_from_offsets": words.topic_from_offsets,
    "coerce_store_rows": store.coerce_store_rows,
    "rejected_store_rows": store.rejected_store_rows,
    "store_key_conflicts": store.store_key_conflicts,
    "seed_for_day": store.seed_for_day,
    "store_scan": store.store_scan,
    "tokenize_lines": words.tokenize_lines,
    "word_totals": words.word_totals,
    "documents_line_word_counts": words.documents_line_word_counts,
    "events_product_totals": shared.events_product_totals,
    "events_stream_totals": shared.events_stream_totals,
    "lineitem_running_totals": shared.lineitem_running_totals,
    "line_word_count_job": words.file_word_counts,
    "running_word_totals": words.running_word_totals,
    "line_source": words.numbered_lines,
}
TABLES = ["order_log", "message_log", "line_files", "total_store", "start_offsets",
          "events", "lineitem", "documents"]


def _duckdb(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_every_statement_has_a_query():
    assert set(reference_sql()) == set(QUERIES)
    assert jobs is not None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, data_dir, scale, name):
    tables_dir = f"{data_dir}/{scale}"
    got = as_bag(QUERIES[name](spark, tables_dir).collect())
    want = as_bag(_duckdb(tables_dir).execute(reference_sql()[name]).fetchall())
    assert got == want, diff(got, want)
