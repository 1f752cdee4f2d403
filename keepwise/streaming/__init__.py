"""Structured Streaming jobs: continuous ingest, monthly revenue and scoring.

Every job reads a landing folder with a declared schema, processes each
micro-batch with ``foreachBatch`` and writes the batch's rows to a folder
keyed by the batch id.  A restarted query replays an unfinished batch from
its checkpoint and overwrites that batch's folder, so output is neither lost
nor repeated.  Repeats across micro-batches are removed either against the
output table itself (invoice lines, pruned to the months a batch touches) or
with streaming de-duplication on an id (requests, lookups).
"""
