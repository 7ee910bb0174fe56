"""Structured Streaming jobs that incrementally update stored tables as entries arrive.

Entries can be weeks late and must not be dropped, so no job sets a watermark. State therefore grows
with the data; ``build_session`` selects Spark's RocksDB state store, which keeps it off-heap.
"""
