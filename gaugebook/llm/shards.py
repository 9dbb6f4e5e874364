"""Apply vectorized functions to a DataFrame's texts, one size-bounded shard at a time."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARD_BYTES = 2 << 20

ID_COLUMNS = ("doc_id",)

# Composite key that identifies a document even when its id is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

MeasureFn = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]]


def shards(
    batches: Iterable[pa.RecordBatch], size: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into shards with about `size` bytes of `text`, or one longer text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        split_offsets = np.linspace(
            0, end_offsets[-1], math.ceil(end_offsets[-1] / size) + 1
        )[1:-1]
        boundaries = sorted(
            {
                0,
                *np.searchsorted(end_offsets, split_offsets, side="right").tolist(),
                len(batch),
            }
        )
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


def annotate(
    docs: DataFrame,
    measure_fn: MeasureFn,
    fields_ddl: str,
    keep: Sequence[str] = ID_COLUMNS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's `keep` columns plus the fields that `measure_fn` computes from its text.

    `measure_fn` receives the texts of a shard, with nulls replaced by empty strings, and returns
    one value per text for every field in `fields_ddl`. A computed field replaces a `keep` column of
    the same name. No shuffle is required.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    passthrough_cols = [name for name in keep if name not in added_schema.names]
    source = docs.withColumn("text", F.col("text").cast("string"))
    source = source.select(*dict.fromkeys([*passthrough_cols, "text"]))
    arrow_fields = to_arrow_schema(added_schema)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            values = measure_fn(shard["text"].fill_null(""))
            columns = {name: shard[name] for name in passthrough_cols}
            columns |= {
                field.name: _to_arrow_array(values[field.name], field.type)
                for field in arrow_fields
            }
            yield pa.record_batch(columns)

    output_schema = StructType(
        [*(source.schema[name] for name in passthrough_cols), *added_schema]
    )
    return source.mapInArrow(annotate_batches, output_schema)


def apply_preserving_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that filters or edits documents, then restore the original columns.

    Columns not in `input_cols` are temporarily renamed so that they cannot collide with columns
    added by the transform.
    """
    aliases = [
        name if name in input_cols else f"_other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def text_hash() -> Column:
    """Return the `text_hash` column of `DOCUMENT_KEY`."""
    return F.xxhash64("text").alias("text_hash")


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
