"""Running a function over whole texts in tasks, beside the row's other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Called once in a task; returns the function that turns a batch of texts into new columns.
Worker = Callable[[], Callable[[pa.Array], Sequence[pa.Array]]]


#: About as many bytes are worked on at once, if no single row has more.
PORTION_BYTES = 8_000_000


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of bounded size."""
    rows = max(1, batch.num_rows * PORTION_BYTES // max(1, batch.nbytes))
    yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def annotate(df: DataFrame, text: str, keep: Sequence[str], new: str, worker: Worker) -> DataFrame:
    """The ``keep`` columns of ``df`` and the columns that ``worker`` makes of each text.

    ``new`` is the DDL of the made columns.  They come in one struct column
    ``made``, so they can't clash with names in ``df``; the kept columns come in
    one struct column ``row``.  Null texts reach the worker as nulls.
    """
    columns = list(dict.fromkeys([*keep, text]))
    packed = df.select(F.struct(*(df[f"`{c}`"] for c in columns)).alias("row"))
    kept = T.StructType([packed.schema["row"].dataType[c] for c in keep])
    made = T.StructType.fromDDL(new)
    names = [f.name for f in made.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in (part for whole in batches for part in portions(whole)):
            work = work or worker()
            fields = dict(zip(columns, batch.column(0).flatten(), strict=True))
            outputs = work(fields[text])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.StructArray.from_arrays([fields[c] for c in keep], list(keep)),
                    pa.StructArray.from_arrays(list(outputs), names),
                ],
                ["row", "made"],
            )

    schema = T.StructType([T.StructField("row", kept), T.StructField("made", made)])
    return packed.mapInArrow(run, schema)
