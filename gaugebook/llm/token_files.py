"""Write a corpus as flat files of token ids that a trainer can memory-map.

The corpus is a single token stream ordered by doc_id and sharded at document boundaries. Each
shard has three headerless files of little-endian integers:

    <stem>.tokens    unsigned token ids of `id_bytes` each: 2 if the vocabulary fits, else 4
    <stem>.offsets   unsigned 64-bit: each document's start offset, plus the end of the last one
    <stem>.docs      signed 64-bit: each doc_id; the first `null_ids` entries represent null

The Parquet table `manifest` lists the shards. Its `first_token` and `first_document` columns are
prefix sums that locate each shard in the stream, so no task needs the sizes of other shards. The
manifest is written last and each task attempt uses a unique stem, so readers never see a partial
file. It also stores each file's CRC-32, because headerless ids look valid even when corrupted.
"""

from __future__ import annotations

import math
import secrets
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from gaugebook.distributed.running import with_running_aggregate
from gaugebook.folders import Folder, materialize_and_measure, release
from gaugebook.llm.arrays import run_starts
from gaugebook.llm.shards import shards
from gaugebook.llm.tokenization import ID_BYTES, TextEncoder, load_encoder
from gaugebook.llm.words import text_bytes
from gaugebook.sources.bucket import BucketClient

MANIFEST = "manifest"
SHARD_TEXT_BYTES = 64 << 20

# Past this count shards grow larger instead, which bounds the manifest and the broadcast boundaries.
MAX_SHARDS = 200_000

_TOKENS_PER_BATCH = 1 << 20
_BYTES_PER_READ = 8 << 20
_FILE_EXTENSIONS = ("tokens", "offsets", "docs")
_SHARDS = pa.schema(
    dict(shard=pa.int32(), stem=pa.string(), id_bytes=pa.int32())
    | dict.fromkeys(("documents", "null_ids", "tokens"), pa.int64())
    | {f"{extension}_crc32": pa.int64() for extension in _FILE_EXTENSIONS}
)
_CORRUPT_FILES_SCHEMA = pa.schema(
    dict(shard=pa.int32(), file=pa.string(), problem=pa.string())
)
_DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), start=pa.int64(), n_tokens=pa.int64(), ids=pa.binary())
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | Path,
    end_id: int,
    by_word: bool = False,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Write each document's tokens, followed by `end_id`, under `path` and return the manifest.

    A null or empty text is written as just `end_id`, and a document never spans shards. Null ids
    sort first. Rows with the same id are all written, ordered by text hash, and a heavily
    duplicated row is spread across several shards. Other columns are ignored. Empty input produces
    an empty manifest.

    `path` must be accessible to all executors and must not already contain a completed corpus.
    Texts are encoded once and only their token ids are shuffled. For `by_word`, see `load_encoder`.
    """
    folder = Folder(docs.sparkSession, path).qualified()
    if (folder / MANIFEST).names("*.parquet"):
        raise FileExistsError(f"{path} already holds token files")
    max_token_id = max(
        end_id, *Tokenizer.from_file(str(tokenizer)).get_vocab().values()
    )
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    normalized = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).fillna("")
    keyed = normalized.withColumn("key", _sort_key())
    boundaries = _compute_shard_boundaries(keyed, shard_text_bytes)
    encode = partial(
        _encode_documents,
        encoder=load_encoder(tokenizer, by_word),
        end=np.array(end_id, id_type),
        limits=docs.sparkSession.sparkContext.broadcast(boundaries),
    )
    shard_stats = (
        keyed.mapInArrow(encode, "shard int, key string, doc_id long, ids binary")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(
            partial(_write_shards, root=folder.path, id_type=id_type),
            from_arrow_schema(_SHARDS),
        )
    )

    # An unpartitioned window is safe here because there is only one row per shard.
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {"first_document": "documents", "first_token": "tokens"}
    manifest = shard_stats.withColumns(
        {name: F.sum(size).over(preceding) for name, size in prefix_sums.items()}
    )
    manifest.fillna(0, list(prefix_sums)).write.mode("append").parquet(
        (folder / MANIFEST).path
    )
    return docs.sparkSession.read.schema(manifest.schema).parquet(
        (folder / MANIFEST).path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: doc_id, its `start` offset in the stream, n_tokens and `ids`.

    Token ids are returned as little-endian 32-bit integers regardless of their width on disk. Each
    task reads one shard and fails if its file sizes do not match the manifest.
    """
    return _map_shards(Folder(spark, path), _read, _DOCUMENTS_SCHEMA)


def find_corrupt_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Verify all checksums and return the `shard`, `file` and `problem` of each corrupt file.

    `problem` is "missing", or "altered" if the CRC-32 differs from the one recorded at write time.
    This reads every byte, and is useful after copying a corpus, for example.
    """
    return _map_shards(Folder(spark, path), _verify_checksums, _CORRUPT_FILES_SCHEMA)


class TokenFileReader:
    """Random access to the token files for a trainer, without a Spark session."""

    def __init__(self, path: str) -> None:
        self._store = BucketClient(path)
        manifest = pq.read_table(
            self._store.path(MANIFEST), filesystem=self._store.filesystem
        )
        self._entries = manifest.sort_by("shard").to_pylist()
        self._first_documents = np.sort(manifest["first_document"].to_numpy())
        self._first_tokens = np.sort(manifest["first_token"].to_numpy())
        self.documents = sum(entry["documents"] for entry in self._entries)
        self.tokens = sum(entry["tokens"] for entry in self._entries)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the stream."""
        if not 0 <= index < self.documents:
            raise IndexError(f"there are {self.documents} documents")
        entry = self._entries[
            np.searchsorted(self._first_documents, index, "right") - 1
        ]
        reader = _ShardReader(self._store, entry)
        local_index = index - entry["first_document"]
        return reader.tokens(*reader.offsets(local_index, local_index + 2).tolist())

    def window(self, start: int, length: int) -> np.ndarray:
        """Return `length` token ids from `start`, crossing document and shard boundaries."""
        if not 0 <= start < start + length <= self.tokens:
            raise IndexError(f"there are {self.tokens} tokens")
        first, last = np.searchsorted(
            self._first_tokens, [start, start + length - 1], "right"
        )
        chunks = []
        for entry in self._entries[first - 1 : last]:
            local_range = np.array([start, start + length]) - entry["first_token"]
            chunks.append(
                _ShardReader(self._store, entry).tokens(
                    *local_range.clip(0, entry["tokens"])
                )
            )
        return np.concatenate(chunks)

    def origin(self, position: int) -> tuple[int | None, int]:
        """Map a stream position to its doc_id and the token offset within that document."""
        if not 0 <= position < self.tokens:
            raise IndexError(f"there are {self.tokens} tokens")
        entry = self._entries[
            np.searchsorted(self._first_tokens, position, "right") - 1
        ]
        reader = _ShardReader(self._store, entry)
        local_position = position - entry["first_token"]
        starts = reader.offsets(0, entry["documents"])
        index = int(np.searchsorted(starts, np.uint64(local_position), "right")) - 1
        return reader.doc_ids(index, index + 1)[0].as_py(), local_position - int(
            starts[index]
        )


@dataclass(frozen=True)
class _ShardReader:
    """Reads one shard's files, using memory mapping locally and range reads on remote storage."""

    store: BucketClient
    entry: dict

    def tokens(self, start: int, stop: int) -> np.ndarray:
        dtype = f"<u{self.entry['id_bytes']}"
        return self._slice("tokens", np.dtype(dtype), self.entry["tokens"], start, stop)

    def offsets(self, start: int, stop: int) -> np.ndarray:
        return self._slice(
            "offsets", np.dtype("<u8"), self.entry["documents"] + 1, start, stop
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        ids = self._slice("docs", np.dtype("<i8"), self.entry["documents"], start, stop)
        return pa.array(ids, mask=np.arange(start, stop) < self.entry["null_ids"])

    def _slice(
        self,
        extension: str,
        dtype: np.dtype,
        expected_count: int,
        start: int,
        stop: int,
    ) -> np.ndarray:
        filesystem = self.store.filesystem
        path = self.store.path(f"{self.entry['stem']}.{extension}")
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            if file.size() != expected_count * dtype.itemsize:
                raise OSError(f"{path} does not have the size that the manifest states")
            file.seek(start * dtype.itemsize)
            return np.frombuffer(
                file.read_buffer((stop - start) * dtype.itemsize), dtype
            )


@dataclass
class _ChecksumWriter:
    """Wraps an output stream and keeps a running CRC-32 of the bytes written."""

    stream: pa.NativeFile
    crc32: int = 0

    def write(self, values: np.ndarray) -> None:
        self.stream.write(values)
        self.crc32 = zlib.crc32(values, self.crc32)


def _map_shards(folder: Folder, func: Callable, schema: pa.Schema) -> DataFrame:
    """Apply `func` to the manifest rows, one task per shard, passing the corpus path as `root`."""
    manifest = folder.spark.read.parquet((folder / MANIFEST).path)
    repartitioned = manifest.repartitionById(max(1, manifest.count()), "shard")
    return repartitioned.mapInArrow(
        partial(func, root=folder.qualified().path), from_arrow_schema(schema)
    )


def _sort_key() -> Column:
    """Build a string key that sorts by doc_id (nulls first) and then by text hash."""
    unsigned_id = F.col("doc_id").bitwiseXOR(F.lit(-(2**63)))
    hex_parts = [
        F.lpad(F.hex(column), 16, "0") for column in (unsigned_id, F.xxhash64("text"))
    ]
    return F.concat(F.coalesce(hex_parts[0], F.lit("-")), hex_parts[1])


def _compute_shard_boundaries(keyed: DataFrame, shard_bytes: int) -> np.ndarray:
    """Compute the sorted end keys of the shards from exact sizes, repeating keys that fill several.

    Spark's range partitioning is avoided because its sampling pass would encode the texts twice,
    and it balances row counts rather than bytes.
    """
    sizes = keyed.groupBy("key").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    sizes, (total_bytes,) = materialize_and_measure(sizes, F.sum("size"))
    target_bytes = max(shard_bytes, math.ceil((total_bytes or 0) / MAX_SHARDS))
    cumulative = with_running_aggregate(
        sizes, "before", F.sum, F.col("size"), order=["key"]
    ).fillna(0)
    boundaries = cumulative.selectExpr(
        "key",
        f"(before + size) DIV {target_bytes} - before DIV {target_bytes} AS shards",
    )
    boundaries = boundaries.where("shards > 0").toArrow().sort_by("key")
    release(sizes)
    return np.repeat(
        np.array(boundaries["key"].to_pylist(), "S32"), boundaries["shards"].to_numpy()
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end: np.ndarray,
    limits: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in shards(batches):
        data, offsets = text_bytes(
            pa.array(encoder.encode(batch["text"]), pa.large_binary())
        )
        ids = np.insert(
            data.view("<u4").astype(end.dtype), offsets[1:] // ID_BYTES, end
        )
        keys = np.array(batch["key"].to_pylist(), "S32")
        lower, upper = (
            np.searchsorted(limits.value, keys, side) for side in ("left", "right")
        )
        # Spread duplicate rows across shards by partition id so that task retries are deterministic.
        shard_ids = lower + TaskContext.get().partitionId() % np.maximum(
            upper - lower, 1
        )
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int32),
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "ids": _to_binary_array(
                    ids, offsets // ID_BYTES + np.arange(len(offsets))
                ),
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], root: str, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    store = BucketClient(root)
    for shard_id, shard_batches in groupby(_split_by_shard(batches), itemgetter(0)):
        stem, n_documents, n_null_ids, n_tokens = (
            f"shard-{shard_id:06d}-{secrets.token_hex(8)}",
            0,
            0,
            0,
        )
        store.filesystem.create_dir(store.path(""))
        with ExitStack() as stack:
            paths = (
                store.path(f"{stem}.{extension}") for extension in _FILE_EXTENSIONS
            )
            streams = map(store.filesystem.open_output_stream, paths)
            writers = [
                _ChecksumWriter(stack.enter_context(stream)) for stream in streams
            ]
            token_writer, offset_writer, doc_id_writer = writers
            offset_writer.write(np.zeros(1, "<u8"))
            for _, batch in shard_batches:
                data, offsets = text_bytes(batch["ids"])
                token_writer.write(data)
                offset_writer.write(
                    (n_tokens + offsets[1:] // id_type.itemsize).astype("<u8")
                )
                doc_id_writer.write(
                    batch["doc_id"].fill_null(0).to_numpy().astype("<i8")
                )
                n_documents += len(batch)
                n_null_ids += batch["doc_id"].null_count
                n_tokens += len(data) // id_type.itemsize
        checksums = (writer.crc32 for writer in writers)
        entry = (
            shard_id,
            stem,
            id_type.itemsize,
            n_documents,
            n_null_ids,
            n_tokens,
            *checksums,
        )
        yield pa.record_batch([[value] for value in entry], schema=_SHARDS)


def _split_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(shard_ids)), len(batch)]
        ):
            yield int(shard_ids[start]), batch.slice(start, stop - start)


def _read(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    store = BucketClient(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        reader = _ShardReader(store, entry)
        n_documents = entry["documents"]
        offsets = reader.offsets(0, n_documents + 1).astype(np.int64)
        batch_starts = np.searchsorted(
            offsets, np.arange(0, entry["tokens"], _TOKENS_PER_BATCH)
        )
        for start, stop in pairwise(sorted({*batch_starts.tolist(), n_documents})):
            bounds = offsets[start : stop + 1]
            ids = _to_binary_array(
                reader.tokens(bounds[0], bounds[-1]).astype("<u4"), bounds - bounds[0]
            )
            span_columns = bounds[:-1] + entry["first_token"], np.diff(bounds)
            yield pa.record_batch(
                [reader.doc_ids(start, stop), *span_columns, ids],
                schema=_DOCUMENTS_SCHEMA,
            )


def _verify_checksums(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    store = BucketClient(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for extension in _FILE_EXTENSIONS:
            filename = f"{entry['stem']}.{extension}"
            if (actual_crc32 := _compute_crc32(store, filename)) != entry[
                f"{extension}_crc32"
            ]:
                problem = "missing" if actual_crc32 is None else "altered"
                yield pa.record_batch(
                    [[entry["shard"]], [filename], [problem]],
                    schema=_CORRUPT_FILES_SCHEMA,
                )


def _compute_crc32(store: BucketClient, filename: str) -> int | None:
    if store.stat(filename).version is None:
        return None
    crc32 = 0
    with store.filesystem.open_input_stream(
        store.path(filename), compression=None
    ) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            crc32 = zlib.crc32(chunk, crc32)
    return crc32


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one value for the ids between each pair of consecutive bounds."""
    offsets = pa.py_buffer((bounds * ids.itemsize).astype(np.int64))
    buffers = [None, offsets, pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
