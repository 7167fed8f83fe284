"""Structured Streaming jobs: landed files and broker messages into bronze,
and bronze into silver, daily sales, review scores, alerts and windows.

Loads write each micro-batch into its own ``load_id`` folders by dynamic
partition overwrite, and alerts and closed windows go through Spark's file
sink, so every micro-batch lands exactly once across restarts. Tables that
are upserted are maintained with ``foreachBatch`` and an idempotent,
version-ranked merge that rewrites only the touched day partitions, so
re-running a batch after a failure leaves the same table.
"""
