"""Texts in compressed form, for steps that have to move them between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def pack(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes of texts in compressed form for the way between tasks, the length first; null is empty."""
    codec = pa.Codec("zstd", 1)
    raw = (t.encode("utf-8", "surrogatepass") for t in texts.fill_null("").to_pylist())
    return pa.array([len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in raw], pa.binary())


def unpacked_size(packed: pa.Scalar) -> int:
    return int.from_bytes(packed.as_py()[:8], "little")


def unpack(packed: pa.Scalar) -> bytes:
    value = packed.as_py()
    size = int.from_bytes(value[:8], "little")
    return pa.Codec("zstd").decompress(value[8:], decompressed_size=size, asbytes=True) if size else b""


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id, packed`` of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pack(batch.column(1))], names=["doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, packed binary")
