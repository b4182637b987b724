"""tallystream: order and text stream analytics on Spark DataFrames.

The package turns archived or live topic records into typed orders, keeps
running quantities per product (optionally seeded from stored totals and
reset after a product has been idle), upserts those totals into a keyed
store, and counts words per micro-batch. Every operator is a function from
DataFrame to DataFrame, so the same code serves streams and backfills.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
