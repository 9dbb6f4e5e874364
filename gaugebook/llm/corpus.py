"""Read the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: item_id and text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human labels for a subset of documents: doc_id, quality (0/1) and toxic (0/1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns: conv_id, turn, role and text."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixed-dimension embeddings: vec_id and embedding."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in `fold` of `folds`, by CRC-32 of doc_id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
