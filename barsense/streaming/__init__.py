"""Structured Streaming jobs that keep roll-ups and forecasts current as rows arrive.

Each stream processes micro-batches with ``foreachBatch``.  What it must
remember is bounded or split by day, so that a batch reads only what it
touches, however long the stream has run.  Results and state are growing
tables with one write per batch: a batch that is replayed after a stop finds
its write there and never counts twice.
"""
