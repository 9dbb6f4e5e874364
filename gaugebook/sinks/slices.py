"""Materialized dataset split into slices of bounded size that are read one at a time."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.folders import Folder

_METADATA_FILE = "_slices.json"


class SlicedDataset(Sequence[DataFrame]):
    """The slices written to a folder by `cut`. Reading a slice scans only its own files."""

    def __init__(self, folder: Folder) -> None:
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        self._folder = folder
        self._count = metadata["slices"]
        self._schema = StructType.fromJson(metadata["schema"])

    @classmethod
    def cut(cls, df: DataFrame, max_rows: int, folder: Folder) -> SlicedDataset:
        """Materialize `df` once in a new folder, as the fewest slices of up to `max_rows` rows."""
        if max_rows < 1:
            raise ValueError("a slice must have room for a row")
        observation = Observation()
        full_path = (folder / "whole").path
        df.observe(observation, F.count("*").alias("rows")).write.parquet(full_path)
        num_slices = math.ceil(observation.get.get("rows", 0) / max_rows)
        if num_slices > 1:
            indexed_df = _with_row_index(
                folder.spark.read.schema(df.schema).parquet(full_path)
            )
            sliced_df = indexed_df.select(
                *df.columns, F.expr(f"_rank DIV {max_rows}").alias("slice")
            )
            sliced_df.write.partitionBy("slice").parquet((folder / "sliced").path)
        folder.write_text(
            _METADATA_FILE,
            json.dumps({"slices": num_slices, "schema": df.schema.jsonValue()}),
        )
        return cls(folder)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> DataFrame:
        if not 0 <= number < self._count:
            raise IndexError(number)
        subfolder = f"sliced/slice={number}" if self._count > 1 else "whole"
        return self._folder.spark.read.schema(self._schema).parquet(
            (self._folder / subfolder).path
        )


def _with_row_index(parquet_df: DataFrame) -> DataFrame:
    """Add a zero-based global row index, `_rank`, to a Parquet scan without sorting its rows."""
    positioned_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    # The unpartitioned window is cheap because it processes only one row per file.
    offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        positioned_df.groupBy("_file").count().select("_file", offset.alias("_start"))
    )
    return positioned_df.join(offsets_df, "_file").withColumn(
        "_rank", F.col("_start") + F.col("_row")
    )
