"""Structured Streaming jobs over the write log and landed search pages.

Every job is a stateful streaming query whose update-mode output goes to a
*changelog sink*: each micro-batch's updated rows are written to their own
``batch_id=N`` folder, replacing that folder if the batch is replayed after
a failure.  The current result is, per key, the row of the highest batch.
Together with the query's checkpoint this gives exactly-once results across
stops, restarts and executor loss, without rewriting earlier output.
"""
