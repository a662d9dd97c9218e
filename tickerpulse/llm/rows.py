"""Row functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Input rows whose results are sent on together.
STEP = 500


def flat_map(df: DataFrame, prepare: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Turn each row into any number of rows.

    ``prepare()`` runs once per task and returns the row function, which takes the
    row's columns and yields tuples in the order of ``schema``.  Memory is bounded
    by an Arrow batch and the results of a few rows.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for at in range(0, len(batch), STEP):
                columns = [c.to_pylist() for c in batch.slice(at, STEP).columns]
                rows = [out for row in zip(*columns, strict=True) for out in function(*row)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), arrow.types, strict=True)],
                        schema=arrow)

    return df.mapInArrow(run, schema)
