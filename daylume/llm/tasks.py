"""Helpers for applying Python functions to document text inside Spark tasks."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from daylume.llm.corpus import pack_document, unpack_document, text_or_empty

# Texts are processed in batches of about this size, so that temporary arrays stay in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

# Pickle task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Annotator = Callable[[list[bytes]], Sequence]


class _CloudpickleWrapper:
    """Wrapper that unpickles as ``value``. Broadcasts use plain pickle, which serializes classes only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model. Each Python worker loads it once, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def map_texts(
    docs: DataFrame,
    annotate: Annotator,
    schema: str,
    carry: Sequence[str] = (),
    content: Column | None = None,
) -> DataFrame:
    """Map each row of ``docs`` to one output row with the columns in ``schema``, without a shuffle.

    ``annotate`` is broadcast. It takes a list of UTF-8 texts, or the bytes of ``content`` if given, and returns one
    sequence of values per output column.
    """
    annotated_df = annotate_rows(docs, pack_document(carry), annotate, schema, content)
    return unpack_document(annotated_df, *annotated_df.columns[1:])


def annotate_rows(
    docs: DataFrame,
    passthrough_col: Column,
    annotate: Annotator,
    schema: str,
    content: Column | None = None,
) -> DataFrame:
    """Like ``map_texts``, but keep only ``passthrough_col`` from the input."""
    input_df = docs.select(
        passthrough_col,
        (text_or_empty() if content is None else content)
        .cast("binary")
        .alias("content"),
    )
    annotation_schema = StructType.fromDDL(schema)
    output_schema = StructType([input_df.schema[0], *annotation_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in annotation_schema]
    broadcast_annotator = share(docs.sparkSession, annotate)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            values = broadcast_annotator.value(batch["content"].to_pylist())
            columns = [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [batch.column(0), *columns], names=output_schema.names
            )

    return input_df.mapInArrow(annotate_batches, output_schema)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``TEXT_BATCH_BYTES`` in the binary ``content`` column."""
    # A reused worker may still hold a previous job's model, whose caches only the cyclic garbage collector frees.
    gc.collect()
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["content"]).to_numpy(), dtype=np.int64
        )
        start_rows = np.flatnonzero(
            np.diff(end_offsets // TEXT_BATCH_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(start_rows, [*start_rows[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
