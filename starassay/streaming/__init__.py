"""Structured Streaming jobs that incrementally update result tables as files arrive.

Archive files can arrive weeks late, and late data can change an earlier result, so no job sets a
watermark: state is stored in RocksDB or in tables and nothing is dropped. Arrival order, batch
boundaries and restarts have no effect on the final tables. Each batch writes only its own changes.
"""
