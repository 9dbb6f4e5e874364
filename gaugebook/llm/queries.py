"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.folders import create_scratch_folder
from gaugebook.llm import corpus
from gaugebook.llm.decontamination import find_contamination
from gaugebook.llm.language_id import identify_languages, train_language_id
from gaugebook.llm.language_model import score_with_ngram_model
from gaugebook.llm.licences import UNKNOWN, scan_licences, train_licence_classifier
from gaugebook.llm.line_dedup import deduplicate_lines
from gaugebook.llm.packing import SEQUENCE_TOKENS, pack_pieces
from gaugebook.llm.quality import evaluate_quality
from gaugebook.llm.simhash import find_near_duplicate_groups
from gaugebook.llm.token_counts import count_tokens, read_pieces
from gaugebook.llm.token_files import read_token_files, write_token_files
from gaugebook.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from gaugebook.llm.toxicity import score_toxicity, train_toxicity

TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
TOKEN_FILE_END_OF_DOCUMENT_ID = 1
TOKEN_COUNT_MODEL_FILE = "piece_bpe_32k.model"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(corpus.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its host pass the filters."""
    return evaluate_quality(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(0, folds=5)
    labels = corpus.labels(spark, data_dir).where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(1, folds=3)
    predictions = identify_languages(docs, train_language_id(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the paragraph most likely to be a notice."""
    docs = corpus.documents(spark, data_dir)
    top_finding_sql = """array_max(transform(
        filter(findings, found -> found.confirmed),
        found -> struct(found.probability, found.similarity, found.paragraph, found.family)))"""
    scanned = scan_licences(docs, train_licence_classifier(docs))
    return scanned.withColumn("surest", F.expr(top_finding_sql)).select(
        "doc_id",
        F.coalesce("surest.family", F.lit(UNKNOWN)).alias("licence"),
        "surest.paragraph",
        "surest.probability",
        "surest.similarity",
        F.array_join("licences", ",").alias("all_licences"),
        "n_paragraphs",
        F.expr("size(filter(findings, found -> NOT found.confirmed))").alias(
            "n_unconfirmed"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 80% of the corpus."""
    scored = score_with_ngram_model(
        corpus.documents(spark, data_dir), ~corpus.in_fold(1, folds=5)
    )
    return scored.select(
        "doc_id",
        (~F.col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document overlaps the benchmark, and which items it matches."""
    contamination = find_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
    item_ids = F.array_sort(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    pieces = read_pieces(resolve_tokenizer_path(TOKEN_COUNT_MODEL_FILE))
    return count_tokens(corpus.documents(spark, data_dir), pieces)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    return pack_pieces(
        build_training_pieces(corpus.documents(spark, data_dir)).drop("ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    deduplicated = deduplicate_lines(corpus.documents(spark, data_dir))
    n_deleted_runs = F.size("deleted_runs").cast("long")
    return deduplicated.withColumn("n_deleted_runs", n_deleted_runs).drop(
        "deleted_runs"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to scratch space and return each document's location and token checksum."""
    docs = corpus.documents(spark, data_dir)
    path = create_scratch_folder(spark, "tokens").path
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER_FILE)
    write_token_files(
        docs, path, tokenizer_path, TOKEN_FILE_END_OF_DOCUMENT_ID, by_word=True
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces with the training tokenizer and add a CRC-32 of the token ids."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
