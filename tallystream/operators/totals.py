"""Per-product quantities, batch sums and running totals.

A batch is a micro-batch of arriving orders, identified by ``batch_ts``.
Table forms compute every batch of a backfill at once with window
functions over (product, batch_ts); the streaming job feeds the same batch
sums through a stateful processor. Both give identical rows.

Batch sums are pre-aggregated first, so a product contributes at most one
row per batch however many orders it has: a hot product costs one row per
batch, not one row per order. The running scan is then cut into time
buckets per product (see ``carry_totals``), so no task holds a product's
whole history either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.time import floor_to_seconds, seconds_between, utc_date_string, utc_day
from tallystream.operators.decode import with_decoded_order
from tallystream.operators.sequence import join_on_groups
from tallystream.session import materialize
from tallystream.sources.topics import RECORD_KEY

# Micro-batch length of the order-totals job, in seconds.
ORDER_BATCH_SECONDS = 2
# Idle time after which a product's running total restarts from zero.
IDLE_TIMEOUT_SECONDS = 86_400
# Batches per time bucket when a key's history is cut for the running scan:
# a day of two-second batches.
BATCHES_PER_BUCKET = 43_200
SECONDS_PER_BUCKET = ORDER_BATCH_SECONDS * BATCHES_PER_BUCKET


def bucket_seconds_for(batch_seconds: int) -> int:
    """Bucket width that holds at most ``BATCHES_PER_BUCKET`` batches of a key."""
    return batch_seconds * BATCHES_PER_BUCKET


def product_quantities(orders: DataFrame, batch_seconds: int = ORDER_BATCH_SECONDS) -> DataFrame:
    """Project decoded orders to (key, batch_ts, product_id, 64-bit quantity)."""
    return orders.select(
        *RECORD_KEY,
        floor_to_seconds(F.col("record_ts"), batch_seconds).alias("batch_ts"),
        "product_id",
        F.col("prod_num").cast("long").alias("quantity"))


def batch_product_sums(quantities: DataFrame) -> DataFrame:
    """Sum quantity and count orders per (batch_ts, product_id)."""
    return quantities.groupBy("batch_ts", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("orders"))


def batch_sums_from_records(records: DataFrame,
                            batch_seconds: int = ORDER_BATCH_SECONDS) -> DataFrame:
    """Batch sums straight from raw records.

    Records are decoded where they are read and narrowed to
    (key, batch, product, quantity) before any shuffle. Copies of a record
    are identical, so a ``distinct`` over that narrow row removes them; it
    hashes on the record position, which spreads evenly however hot a
    product or a batch is. The sum then combines map-side, so its shuffle
    carries at most one partial sum per (batch, product) per task.
    """
    decoded = with_decoded_order(records).where("valid").select(
        *RECORD_KEY,
        floor_to_seconds(F.col("timestamp"), batch_seconds).alias("batch_ts"),
        "product_id", F.col("prod_num").cast("long").alias("quantity"))
    return batch_product_sums(decoded.distinct())


def job_start(sums: DataFrame) -> Column:
    """The earliest batch of the input, as a scalar subquery column."""
    return sums.select(F.min("batch_ts")).scalar()


def _segmented(running: Column, quantity: Column, starts: Column, frame) -> Column:
    """Running sum that restarts at rows flagged ``starts`` (0 before any start)."""
    base = F.last(F.when(starts, running - quantity), ignorenulls=True).over(frame)
    return running - F.coalesce(base, F.lit(0))


def carry_totals(sums: DataFrame, *, idle_seconds: int | None = None,
                 seeds: DataFrame | None = None, start: Column | None = None,
                 key: str | list[str] = "product_id", diagnostics: bool = False,
                 bucket_seconds: int = SECONDS_PER_BUCKET,
                 materialized: bool = True) -> DataFrame:
    """Running total per key over batches, with optional seed and idle reset.

    ``sums`` has (batch_ts, key, quantity). Each row emits carried + quantity,
    where carried is the key's previous emitted total, its seed before its
    first batch, or 0. With ``idle_seconds``, the carried total is dropped
    when the previous batch (or, for a seed, ``start``) lies more than
    ``idle_seconds`` earlier; exactly ``idle_seconds`` keeps it. Seeds are
    (key, total_count) and count as renewed at ``start`` (default: the
    earliest batch), or at their own ``batch_ts`` if they have one. Keys with a
    seed but no batches emit nothing. Rows without a batch time belong to no
    batch and are ignored. ``key`` may be several columns.

    The scan is split in two levels so that no task holds a key's whole
    history: rows are totalled within (key, time bucket of
    ``bucket_seconds``), a small per-bucket table gives each bucket the total
    carried into it, and the two are joined back. A bucket's carry-in is the
    previous bucket's closing total when the gap between them is within the
    idle limit; closing totals chain across buckets until a bucket restarts.

    With ``diagnostics`` the output also has ``idle_since`` and
    ``dropped_total``, set on rows where a carried total was dropped.

    With ``materialized`` (the default) the batch sums and the bucket-level
    scan are checkpointed to the shared folder: both feed two branches of
    the plan, and the job start is read from the small sums table instead of
    recomputing them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = sums.where(F.col("batch_ts").isNotNull()).select(
        "batch_ts", *keys, F.col("quantity").cast("long").alias("quantity"),
        F.lit(False).alias("is_seed"))
    if materialized:
        rows = materialize(rows)
    if seeds is not None:
        if "batch_ts" in seeds.columns:
            at = F.col("batch_ts")
        else:
            at = start if start is not None else job_start(rows)
        seed_rows = seeds.select(at.alias("batch_ts"), *keys,
                                 F.col("total_count").cast("long").alias("quantity"),
                                 F.lit(True).alias("is_seed"))
        rows = rows.unionByName(seed_rows)

    def too_far(later: Column, earlier: Column) -> Column:
        if idle_seconds is None:
            return F.lit(False)
        return seconds_between(later, earlier) > F.lit(idle_seconds)

    rows = rows.withColumn("_bucket", F.floor(F.unix_seconds("batch_ts") / F.lit(bucket_seconds)))
    # Level 1: segmented running sums inside each (key, bucket).
    local = Window.partitionBy(*keys, "_bucket").orderBy(F.col("batch_ts"), F.col("is_seed").desc())
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_ts = F.lag("batch_ts").over(local)
    step = rows.select("*", prev_ts.alias("_prev_ts"),
                       (prev_ts.isNotNull() & too_far(F.col("batch_ts"), prev_ts)).alias("_reset"),
                       F.sum("quantity").over(upto).alias("_running"))
    step = step.withColumns({
        "_open": F.sum(F.col("_reset").cast("int")).over(upto) == F.lit(0),
        "_local": _segmented(F.col("_running"), F.col("quantity"), F.col("_reset"), upto),
    })
    if diagnostics:
        step = step.withColumns({"_prev_local": F.lag("_local").over(local),
                                 "_prev_open": F.lag("_open").over(local)})
    if materialized:
        step = materialize(step)

    # Level 2: one row per (key, bucket); chain closing totals across buckets.
    buckets = step.groupBy(*keys, "_bucket").agg(
        F.min("batch_ts").alias("_first_ts"), F.max("batch_ts").alias("_last_ts"),
        F.max(F.col("_reset").cast("int")).alias("_has_reset"),
        F.max_by("_local", F.unix_micros("batch_ts") * 2 + (~F.col("is_seed")).cast("long"))
         .alias("_closing_local"))
    order = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last_ts").over(order)
    linked = buckets.select(
        "*", prev_last.alias("_prev_last"),
        (prev_last.isNotNull() & ~too_far(F.col("_first_ts"), prev_last)).alias("_linked"))
    chain = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = linked.withColumn("_running_close", F.sum("_closing_local").over(chain))
    restarts = ~(F.col("_linked") & (F.col("_has_reset") == F.lit(0)))
    linked = linked.withColumn(
        "_closing", _segmented(F.col("_running_close"), F.col("_closing_local"), restarts, chain))
    carry = linked.select(
        *keys, "_bucket",
        F.when(F.col("_linked"), F.lag("_closing").over(order)).alias("_carry_in"),
        F.when(F.col("_prev_last").isNotNull() & ~F.col("_linked"), F.col("_prev_last"))
         .alias("_entry_idle_since"),
        F.when(F.col("_prev_last").isNotNull() & ~F.col("_linked"), F.lag("_closing").over(order))
         .alias("_entry_dropped"))

    # Level 3: add each bucket's carry-in to the rows before its first restart.
    out = join_on_groups(step, carry, [*keys, "_bucket"])
    carried = F.coalesce(F.col("_carry_in"), F.lit(0))
    out = out.withColumn("total_count",
                         F.col("_local") + F.when(F.col("_open"), carried).otherwise(F.lit(0)))
    cols = ["batch_ts", *keys, "total_count"]
    if diagnostics:
        first_in_bucket = F.col("_prev_ts").isNull()
        prev_total = F.col("_prev_local") + F.when(F.col("_prev_open"), carried).otherwise(F.lit(0))
        out = out.withColumns({
            "idle_since": F.when(F.col("_reset"), F.col("_prev_ts"))
                           .when(first_in_bucket, F.col("_entry_idle_since")),
            "dropped_total": F.when(F.col("_reset"), prev_total)
                              .when(first_in_bucket, F.col("_entry_dropped")),
        })
        cols += ["idle_since", "dropped_total"]
    return out.where(~F.col("is_seed")).select(*cols)


def running_totals(sums: DataFrame) -> DataFrame:
    """Running quantity per product with no seed and no idle reset."""
    return carry_totals(sums)


def expiring_totals(sums: DataFrame, idle_seconds: int = IDLE_TIMEOUT_SECONDS) -> DataFrame:
    """Running quantity per product, restarting after more than ``idle_seconds`` idle."""
    return carry_totals(sums, idle_seconds=idle_seconds)


def seeded_totals(sums: DataFrame, seeds: DataFrame) -> DataFrame:
    """Running quantity per product starting from its seed, with no idle reset."""
    return carry_totals(sums, seeds=seeds)


def seeded_expiring_totals(sums: DataFrame, seeds: DataFrame,
                           idle_seconds: int = IDLE_TIMEOUT_SECONDS,
                           start: Column | None = None) -> DataFrame:
    """Seeded running quantity per product with the idle reset: the job's core."""
    return carry_totals(sums, seeds=seeds, idle_seconds=idle_seconds, start=start)


def state_expiries(sums: DataFrame, seeds: DataFrame | None = None,
                   idle_seconds: int = IDLE_TIMEOUT_SECONDS,
                   start: Column | None = None) -> DataFrame:
    """Each batch at which a product's carried total was dropped for idleness."""
    out = carry_totals(sums, seeds=seeds, idle_seconds=idle_seconds, start=start,
                       diagnostics=True)
    return out.where(F.col("idle_since").isNotNull()).select(
        "product_id", "batch_ts", "idle_since", "dropped_total")


def stamp_totals(totals: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp totals with the batch clock and its UTC date, ready for the upsert.

    The clock is read once per batch; by default it is ``batch_ts`` itself,
    which keeps replays deterministic.
    """
    at = clock if clock is not None else F.col("batch_ts")
    return totals.withColumn("updated_at", at).withColumn("record_date", utc_date_string(at))


def last_total_per_date(totals: DataFrame) -> DataFrame:
    """What the keyed store ends up holding: the last total of each product and date.

    Of totals with the same batch time, as a batch that arrived in parts has, the one with the
    highest ``batch_id`` counts, if there is such a column.
    """
    stamped = totals.withColumn("record_date", utc_date_string(F.col("batch_ts")))
    order = [c for c in ("batch_ts", "batch_id") if c in totals.columns]
    return stamped.groupBy("product_id", "record_date").agg(
        F.max_by("total_count", F.struct(*order)).alias("total_count"),
        F.max("batch_ts").alias("updated_at"))


def daily_product_totals(quantities: DataFrame) -> DataFrame:
    """Quantity and orders per product per arrival day, restarting every day."""
    dated = quantities.withColumn("record_date", utc_date_string(F.col("batch_ts")))
    return dated.groupBy("product_id", "record_date").agg(
        F.sum("quantity").alias("total_count"), F.count(F.lit(1)).alias("orders"))


# Payload time more than this far behind the record time marks an order late.
LATE_AFTER_SECONDS = 3_600


def late_orders(orders: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Valid orders whose payload time lags their arrival by more than the limit.

    Totals count an order in the batch it arrives in, so a late order adds
    to a later day than the one it was placed on; this lists such orders
    with the lag in seconds.
    """
    lag = seconds_between(F.col("record_ts"), F.col("order_ts"))
    return orders.where(F.col("order_ts").isNotNull() & (lag > F.lit(late_after_seconds))).select(
        "topic", "partition", "offset", "product_id", "prod_num", "order_ts", "record_ts",
        lag.alias("lag_seconds"))


def order_day_close(orders: DataFrame) -> DataFrame:
    """Quantity per product by the order's own UTC day: known when the day closed, and later.

    An order is late if it arrived on a later day than the one it was placed on. Orders without a time
    of their own belong to no day.
    """
    quantity = F.col("prod_num").cast("long")
    dated = orders.where("order_ts IS NOT NULL").withColumn("order_date", utc_date_string(F.col("order_ts")))
    late = utc_day(F.col("record_ts")) > utc_day(F.col("order_ts"))
    return dated.groupBy("product_id", "order_date").agg(
        F.sum(F.when(~late, quantity).otherwise(F.lit(0))).alias("closed_quantity"),
        F.sum(F.when(late, quantity).otherwise(F.lit(0))).alias("late_quantity"),
        F.count_if(late).alias("late_orders"))
