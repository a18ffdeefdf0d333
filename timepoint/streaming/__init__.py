"""Structured Streaming jobs that update tables incrementally as messages and fact files arrive.

Pings can be hours late and vehicle clocks can be decades off, so an event-time watermark would
drop data. These jobs store their state in partitioned tables instead of executor
memory. Each micro-batch reads only the affected partitions and appends only what changed.
"""
