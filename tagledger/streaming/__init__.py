"""Structured Streaming jobs over landed pages.

A snapshot's pages may arrive in several micro-batches.  Jobs that judge whole
snapshots keep the pages until the last one has landed, then handle snapshots
in order of their last landing, then snapshot_id (``whole_snapshots``).  Each
job writes its results into folders keyed by a number that stays the same when
work is repeated: the repetition replaces its own output, and results read
back skip those of the step being rewritten.
"""
