"""A log table that appends one small part per batch and compacts parts as they accumulate."""

from collections.abc import Callable, Set
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gaugebook.folders import Folder
from gaugebook.sinks.parts import PartStore

PARTS_PER_MERGE = 16


class _Span(NamedTuple):
    """The inclusive range of batch numbers in a part, and the key of its last batch."""

    first: int
    last: int
    key: str

    @classmethod
    def parse(cls, name: str) -> "_Span":
        first, last, key = name.split("_", 2)
        return cls(int(first), int(last), key)

    @property
    def name(self) -> str:
        return f"{self.first:012d}_{self.last:012d}_{self.key}"


class BatchLog:
    """A single-writer log with size-tiered compaction. Only parts with the same batch count are
    merged, so part count and write amplification grow logarithmically with the batch count.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str | None = None,
        parts_per_merge: int = PARTS_PER_MERGE,
    ) -> None:
        self._parts = PartStore(folder)
        self._schema = schema
        self._parts_per_merge = parts_per_merge

    def keys(self) -> list[str]:
        """Return the key of the last batch in each part, oldest first."""
        return [span.key for span in self._spans()]

    def append(self, key: str, df: DataFrame) -> DataFrame:
        """Write a batch and read it back, replacing any uncompacted batch with the same key."""
        spans = self._spans()
        batch_number = spans[-1].last + 1 if spans else 0
        replayed = (
            span for span in spans if span.key == key and span.first == span.last
        )
        return self._parts.write(
            next(replayed, _Span(batch_number, batch_number, key)).name, df
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._read(self._spans())

    def last_number(self) -> int:
        """Return the zero-based number of the latest batch, or -1 if the log is empty."""
        return max((span.last for span in self._spans()), default=-1)

    def read_others(self, batch_numbers: Set[int]) -> DataFrame | None:
        """Read the parts containing any batch outside `batch_numbers`; return None if none do."""
        spans = [
            span
            for span in self._spans()
            if {*range(span.first, span.last + 1)} - batch_numbers
        ]
        return self._read(spans) if spans else None

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge each `parts_per_merge` consecutive same-tier parts, applying `merge_fn` to them."""
        while mergeable := self._mergeable():
            merged = mergeable[-1]._replace(first=mergeable[0].first)
            self._parts.write(merged.name, merge_fn(self._read(mergeable)))
            self._parts.retire(
                self._parts.paths().keys() - {span.name for span in self._spans()}
            )

    def _mergeable(self) -> list[_Span]:
        spans = self._spans()
        window_size = self._parts_per_merge
        windows = (
            spans[start : start + window_size]
            for start in range(len(spans) - window_size + 1)
        )
        return next(
            (
                window
                for window in windows
                if len({span.last - span.first for span in window}) == 1
            ),
            [],
        )

    def _spans(self) -> list[_Span]:
        """Return the parts in order, skipping superseded ones left by an interrupted compaction."""
        spans = []
        for span in sorted(
            map(_Span.parse, self._parts.paths()), key=lambda s: (s.first, -s.last)
        ):
            if not spans or span.first > spans[-1].last:
                spans.append(span)
        return spans

    def _read(self, spans: list[_Span]) -> DataFrame:
        return self._parts.read([span.name for span in spans], self._schema)
