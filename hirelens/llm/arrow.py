"""Running a Python function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hirelens.session import ship_package


def map_texts(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str],
    columns: Sequence[tuple[str, str]],
    start: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
) -> DataFrame:
    """One output row per input row: the ``keys`` columns, then computed ``columns`` (name, type).

    ``start`` is called once per task and returns a function from a batch's
    texts to one value list per computed column, so dictionaries and caches
    live for one task only.  Other input columns are not read; a key column
    that shares a name with a computed one gives way to it.
    """
    ship_package(df.sparkSession)
    made = {name for name, _ in columns}
    kept = [k for k in keys if k not in made]
    computed = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in columns])
    schema = T.StructType([df.schema[k] for k in kept] + computed.fields)
    types = list(to_arrow_schema(computed).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            values = apply(batch.column(len(kept)).to_pylist())
            arrays = [batch.column(i) for i in range(len(kept))]
            arrays += [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.select(*kept, df[text_col].alias("_text")).mapInArrow(run, schema)
