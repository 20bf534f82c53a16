"""Incremental conversions: results kept current as records arrive late.

Structured Streaming reads the arriving records (any source: files, Kafka)
and hands each micro-batch to ``foreachBatch``; the batch is reduced to
small per-key partial sums that are merged into versioned tables in a
shared folder. A version becomes visible only when its commit record is
written, and each commit names the batch it applied, so a batch delivered
again after a restart is skipped and a stop between the table writes and
the commit leaves the previous version in force.
"""
