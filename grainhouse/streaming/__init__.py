"""Warehouse loads implemented as Structured Streaming jobs.

Data can arrive arbitrarily late and must never be dropped, so no job uses a watermark. Each job reduces
a micro-batch and appends the result, usually to a `MergeOnReadTable`, keeping any per-key state in
Spark's state store. The cost of a batch therefore scales with the batch size, not the table size.
"""
