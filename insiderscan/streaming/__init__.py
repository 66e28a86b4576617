"""Structured Streaming jobs.

Sources are folders of Parquet files in a table's layout (new files arrive,
each is read once). Sinks are batch-partitioned logs: micro-batch ``n`` adds a
new ``batch_id=n/write_id=<m>`` folder and reads only earlier batches, so a
micro-batch replayed after a failure -- ``foreachBatch`` is at-least-once --
recomputes the same rows; readers keep the latest write of each batch, so
nothing counts twice and nothing is ever deleted. Readers derive the current
table from the log (first or latest row per key), which makes every sink an
idempotent upsert.
"""
