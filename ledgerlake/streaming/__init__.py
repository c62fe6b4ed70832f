"""Streaming jobs that incrementally update tables as new files arrive.

Responses may arrive weeks late and none may be dropped, so no watermark could safely evict state.
Each job therefore keeps its state in its own Parquet tables rather than in Spark's state store,
laid out so that a micro-batch accesses only part of each table.
"""
