"""Properties of the running totals on generated batch sums."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import carry_totals
from tallystream.operators import totals as TT

T0 = dt.datetime(2025, 3, 3)
HOURS = st.integers(min_value=0, max_value=24 * 6)
ROWS = st.lists(st.tuples(HOURS, st.sampled_from(["a", "b", "c", "A", " a"]),
                          st.integers(min_value=-5, max_value=9)),
                min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))
SEEDS = st.dictionaries(st.sampled_from(["a", "b", "z"]), st.integers(-3, 50), max_size=3)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(hours=h), p, q) for h, p, q in rows],
                                 "batch_ts timestamp, product_id string, quantity long")


@SETTINGS
@given(rows=ROWS, seeds=SEEDS, idle=st.sampled_from([None, 86_400, 3 * 3600]),
       bucket=st.sampled_from([3600, 86_400]))
def test_table_form_matches_row_by_row(spark, rows, seeds, idle, bucket):
    seed_df = spark.createDataFrame(list(seeds.items()), "product_id string, total_count long") \
        if seeds else None
    got = TT.carry_totals(_frame(spark, rows), idle_seconds=idle, seeds=seed_df,
                          bucket_seconds=bucket, materialized=False)
    want, _ = carry_totals([(h * 3600, p, q) for h, p, q in rows], seeds if seeds else None,
                           idle=idle, start=min(h for h, _, _ in rows) * 3600)
    assert sorted((int((r.batch_ts - T0).total_seconds()), r.product_id, r.total_count)
                  for r in got.collect()) == sorted(want)


@SETTINGS
@given(rows=ROWS, cut=st.integers(min_value=1, max_value=4))
def test_final_totals_do_not_depend_on_batch_cuts(spark, rows, cut):
    """Without expiry, merging batches changes no product's final total."""
    fine = TT.running_totals(_frame(spark, rows))
    coarse_rows = [((h // cut) * cut, p, q) for h, p, q in rows]
    coarse = TT.running_totals(TT.batch_product_sums(_frame(spark, coarse_rows)))

    def last(df):
        out = {}
        for r in sorted(df.collect(), key=lambda r: r.batch_ts):
            out[r.product_id] = r.total_count
        return out

    assert last(fine) == last(coarse)
