"""Structured Streaming jobs that keep a store's tables up to date.

Hosts deliver late, duplicate and out-of-order data, and none of it may be dropped. A watermark would drop rows, and
without one, state would grow unbounded in executor memory. These jobs therefore keep their state in day-partitioned
tables in the store: each micro-batch reads only the hours or days its rows affect, and commits state and results
atomically under its batch ID. Results are independent of micro-batch boundaries and of stops and restarts.

Every job accepts `poll_seconds`. Given a number, it runs until stopped; given None, it processes the available data
and exits.
"""
