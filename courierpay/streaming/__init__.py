"""Structured Streaming jobs: feed pages into staging, staging into detail and the ledger.

Each job reads its input as a file stream, keeps the stream position in a
checkpoint, and merges every micro-batch with ``foreachBatch`` into tables
of a :class:`courierpay.sources.store.TableStore`. A micro-batch writes new
table versions and then commits them, so a batch replayed after a failure
overwrites its own partial writes and produces the same result.
"""
