"""Running plain Python over columns of text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows turned into Python objects at a time: bounds a worker's memory when texts are long.
SLICE_ROWS = 500


def map_columns(frame: DataFrame, schema: str | StructType, make: Callable[[], Callable[[dict], dict]]) -> DataFrame:
    """Apply a function from columns to columns to every slice of ``frame``.

    ``make`` runs once per task and returns that function: it gets a dict of
    Python lists by column name and returns such a dict for ``schema``.  The
    lists it returns share one length, which may differ from the input's.
    """
    struct = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                out = function({name: rows.column(i).to_pylist() for i, name in enumerate(rows.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, struct)
