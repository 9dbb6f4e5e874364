"""Parquet datasets with atomic commits on any file system or object store."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gaugebook.folders import Folder


@dataclass(frozen=True)
class PartStore:
    """Stores named datasets (parts) under one folder. The last committed attempt per name wins.

    Each attempt writes to its own subfolder and then creates a commit marker in `_committed`.
    Readers resolve parts through the markers, so they never see an interrupted job's partial output.
    """

    folder: Folder

    def paths(self) -> dict[str, str]:
        """Return the path of each committed part, ordered by part name."""
        return {
            _name(marker): (self.folder / marker).path
            for marker in self._markers.names()
        }

    @contextmanager
    def attempt(self, name: str) -> Iterator[Folder]:
        """Yield a new output folder and commit it as the part unless the `with` block raises."""
        folder = self.folder.make_workspace(name)
        yield folder
        self._markers.touch(folder.name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a part and return a DataFrame that reads the written files."""
        with self.attempt(name) as folder:
            df.write.mode("append").parquet(folder.path)
        return self.folder.spark.read.schema(df.schema).parquet(folder.path)

    def read(
        self, names: Iterable[str] | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the named parts, or all by default. `schema` is required if there are no parts."""
        paths = self.paths()
        reader = self.folder.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(
            *(paths[name] for name in (paths if names is None else names))
        )

    def retire(self, names: Iterable[str]) -> None:
        """Soft-delete superseded parts by moving their markers to `_retired`. The data is kept."""
        superseded = set(names)
        markers = [
            marker for marker in self._markers.names() if _name(marker) in superseded
        ]
        self._markers.move_files(markers, self.folder / "_retired")

    @property
    def _markers(self) -> Folder:
        return self.folder / "_committed"


def _name(marker: str) -> str:
    return marker.rpartition("-")[0]
