"""Structured Streaming job handles and stateful operators.

Order-independent aggregates use Spark's state store, where partial aggregation already handles hot keys. Results that
depend on arrival order would send all rows for a key (or every row, for a watermark) through one stateful task. They
run in ``foreachBatch`` instead, applying the batch operator to the new rows plus a few state rows from earlier batches.
"""
