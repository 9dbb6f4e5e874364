"""Test helpers for reading a data directory as Python rows or querying it with DuckDB."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from gaugebook.sources.lab import SCHEMAS
from tests.support.builders import make_arrow_table
from tests.support.plain_report import ReferenceReport, read_report


class LabData:
    def __init__(self, data_dir: Path | str) -> None:
        self.path = str(data_dir)

    @classmethod
    def write(cls, data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> "LabData":
        """Write the tables to `data_dir` as Parquet. Omitted tables are written empty."""
        for name in SCHEMAS:
            table = make_arrow_table(name, tables.get(name, []))
            pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
        return cls(data_dir)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return conn.sql(statement).to_arrow_table().to_pylist()

    @cached_property
    def results(self) -> list[dict]:
        return self.rows("specimen_results")

    @cached_property
    def objects(self) -> dict[str, dict]:
        return {row["name"]: row for row in self.rows("bucket_objects")}

    def reports(self, *prefixes: str) -> dict[str, ReferenceReport]:
        """Parse the CSV reports under the prefixes (default: inbox/), keyed by object name."""
        return {
            name: read_report(row["content"])
            for name, row in self.objects.items()
            if name.startswith(prefixes or "inbox/") and name.lower().endswith(".csv")
        }


def base_name(name: str) -> str:
    return name.rpartition("/")[2]


def group_by(
    rows: Iterable, key: Callable[..., Hashable]
) -> defaultdict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
