"""tagledger: load daily snapshots of a tagged question catalog with Spark.

A list API delivers a catalog of questions, each carrying topic tags, page by
page.  tagledger decodes the landed pages, normalizes them into question, tag
and question-tag link tables, loads them incrementally (change gate,
insert-if-absent keys, integrity checks, rejects, checkpoints) and reports each
question with its tags.  Everything is expressed with DataFrames so Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
