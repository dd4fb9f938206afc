"""Run a function over the texts of a DataFrame, Arrow batch by Arrow batch, beside other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

TEXT = "_text_"


def map_texts(
    docs: DataFrame,
    text: str,
    step: Callable[[pa.Array], Iterator[tuple[int, int, dict[str, pa.Array]]]],
    results: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``keep`` of ``docs`` beside the result columns that ``step`` makes from each text.

    ``step`` gets a column of texts and yields (first row, last row + 1, result arrays) for consecutive
    slices. ``results`` is their schema. Without ``keep``, all columns but the text stay. A result column
    replaces a kept column of the same name.
    """
    schema = StructType(_parse_datatype_string(results).fields)
    made = {f.name.lower() for f in schema.fields}
    kept = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c.lower() not in made]
    # Positional names keep the batches free of clashes, whatever the columns are called.
    source = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(kept)], F.col(f"`{text}`").cast("string").alias(TEXT))
    names = [f"k{i}" for i in range(len(kept))]
    fields = [StructField(n, source.schema[n].dataType) for n in names] + schema.fields
    result_names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(names))
            for start, stop, found in step(texts):
                others = [batch.column(i).slice(start, stop - start) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(others + [found[n] for n in result_names], names=names + result_names)

    mapped = source.mapInArrow(run, StructType(fields))
    return mapped.select(*[F.col(n).alias(c) for n, c in zip(names, kept)], *result_names)
