"""Runs a plain function over every text of a table, inside Arrow batches.

Texts travel as raw UTF-8 bytes, whole, a few megabytes at a time; what a
function keeps between rows (a word memo, a loaded model) lives in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from pyspark.sql.types import _parse_datatype_string as parse_schema


def measure_texts(docs: DataFrame, make: Callable[[], Callable[[list[bytes]], Iterable[tuple]]],
                  fields: str, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
                  ) -> DataFrame:
    """The columns ``keep`` plus the columns ``fields`` (a DDL string), one row per row of ``docs``.

    ``make`` is called once per task and returns the function that maps a batch
    of texts, as bytes, to a tuple of values each. A null text counts as empty.
    Kept columns may be null or repeated; other columns of ``docs`` are not read.
    """
    # A kept text travels once.
    read = list(keep) if text_col in keep else [*keep, F.col(text_col).cast("binary")]
    at = list(keep).index(text_col) if text_col in keep else len(keep)
    out = StructType([*(docs.schema[c] for c in keep), *parse_schema(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        types = [to_arrow_type(f.dataType) for f in out.fields[len(keep):]]
        for batch in batches:
            for part in cut_by_size(batch, at):
                values = zip(*measure([t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], *(pa.array(v, t) for v, t in zip(values, types))],
                    names=out.fieldNames())

    return docs.select(*read).mapInArrow(run, out)


def cut_by_size(batch: pa.RecordBatch, column: int, at_once: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """All rows in order, in slices of about ``at_once`` bytes of the binary ``column``; a longer value is whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // at_once
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
