"""Tests for the corpus queries on sample and empty tables."""

import inspect
import math
import re
from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path
from statistics import fmean, variance
from struct import pack
from zlib import crc32

import duckdb
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from gaugebook.catalog import get_sql_definition
from gaugebook.llm import queries
from gaugebook.llm.language_model import TRIGRAM_STRENGTHS
from gaugebook.llm.licence_templates import LICENCE_FAMILIES
from gaugebook.llm.token_counts import WORD_START, read_pieces
from gaugebook.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, split_words
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_quality import SIGNAL_COLUMNS, reference_signals
from tests.llm.test_simhash import find_connected_components, reference_fingerprint
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lab_data import LabData, group_by
from tests.support.settings import get_executed_plan

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, toxic int",
    }
    for name, schema in {"documents": DOCUMENT_SCHEMA, **schemas}.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    """Return the sample texts keyed and sorted by document ID."""
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "") for row in sample_data.rows("documents")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TRAINING_TOKENIZER_FILE))
    )
    return {
        i: tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in texts.items()
    }


def checksum(ids: list[int]) -> int:
    return crc32(pack(f"<{len(ids)}I", *ids))


def get_column_by_id(data, table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in data.rows(table)
        if row[column] is not None
    }


def accuracy(rows: list[dict], column: str, labels: dict) -> float:
    matches = [
        row[column] == labels[row["doc_id"]] for row in rows if row["doc_id"] in labels
    ]
    return sum(matches) / len(matches)


def held_out(rows: list[dict], fold: int, num_folds: int) -> list[dict]:
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % num_folds == fold)
        for row in rows
    )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_empty_result(spark, empty_corpus, name):
    result_df = QUERIES[name](spark, empty_corpus)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_executed_plan(result_df)
    )
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_benchmark_overlap_matches_sql_definition(spark, sample_data):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_data.path}/{name}.parquet").create_view(name)
        expected = conn.sql(
            get_sql_definition(queries.benchmark_overlap)
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_data.path), expected.to_pylist()
    )


def test_quality_verdicts_agree_with_labels(spark, sample_data):
    rows = collect_rows(queries.quality_verdicts(spark, sample_data.path))
    assert (
        accuracy(rows, "kept", get_column_by_id(sample_data, "labels", "quality"))
        > 0.93
    )


def test_toxicity_precision_and_recall_on_held_out_data(spark, sample_data):
    data = LabData(Path(sample_data.path).with_name("sf0.1"))
    rows = collect_rows(queries.toxicity_scores(spark, data.path))
    labels = data.rows("labels")
    assert all(0 <= row["score"] <= 1 for row in rows)
    predicted = {row["doc_id"]: row["predicted"] for row in held_out(rows, 0, 5)}
    confusion = Counter((row["toxic"], predicted.get(row["doc_id"])) for row in labels)
    true_pos = confusion[1, 1]
    false_neg = confusion[1, 0]
    false_pos = confusion[0, 1]
    assert true_pos >= 50
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.9
    )


def test_language_prediction_accuracy_on_held_out_data(spark, sample_data):
    rows = held_out(
        collect_rows(queries.language_predictions(spark, sample_data.path)), 1, 3
    )
    assert (
        accuracy(rows, "lang_pred", get_column_by_id(sample_data, "documents", "lang"))
        > 0.95
    )


def test_trigram_model_outperforms_unigram_on_held_out_data(spark, sample_data):
    rows = held_out(
        collect_rows(queries.language_model_scores(spark, sample_data.path)), 1, 5
    )
    assert sum(row["score"] for row in rows) > sum(row["base_score"] for row in rows)


def test_simhash_groups_match_brute_force(spark, sample_data, texts):
    hashes = {
        doc_id: reference_fingerprint(text) % 2**64 for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    groups = find_connected_components(list(hashes), edges)
    expected = [
        (i, f"{hashes[i]:016x}", min(groups[i]), len(groups[i])) for i in hashes
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_data.path), expected)


def test_quality_signals_and_smoothed_host_rates_match_reference(
    spark, sample_data, texts
):
    verdicts_df = queries.quality_verdicts(spark, sample_data.path)
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in texts.items()]
    assert_same_rows(verdicts_df.select("doc_id", *SIGNAL_COLUMNS), expected)

    source_by_id = get_column_by_id(sample_data, "documents", "source")
    by_host = group_by(
        collect_rows(verdicts_df), lambda row: source_by_id.get(row["doc_id"]) or None
    )
    by_host.pop(None, None)
    rates = {
        host: fmean(bool(row["failed_rules"]) for row in by_host[host])
        for host in by_host
    }
    mean = fmean(rates.values())
    mean_inv_size = fmean(1 / len(rows) for rows in by_host.values())
    correlation = (variance(rates.values()) / (mean * (1 - mean)) - mean_inv_size) / (
        1 - mean_inv_size
    )
    prior_strength = min(
        1 / max(correlation, 1e-12) - 1, sum(map(len, by_host.values()))
    )
    for host, rows in by_host.items():
        smoothed = (rates[host] * len(rows) + mean * prior_strength) / (
            len(rows) + prior_strength
        )
        assert [row["host_failure_rate"] for row in rows] == pytest.approx(
            [smoothed] * len(rows)
        )


def test_licence_findings_match_template_substring_search(spark, sample_data, texts):
    def find_licences(text: str) -> str:
        matches = (
            name
            for name in LICENCE_FAMILIES
            if any(t in text for t in LICENCE_FAMILIES[name].templates)
        )
        return ",".join(sorted(matches))

    expected = {doc_id: find_licences(text) for doc_id, text in texts.items()}
    assert any(expected.values())
    findings_df = queries.licence_findings(spark, sample_data.path)
    assert_same_rows(findings_df.select("doc_id", "all_licences"), expected.items())


def test_language_model_scores_match_reference(spark, sample_data, texts):
    train_texts = [
        text for doc_id, text in texts.items() if crc32(b"%d" % doc_id) % 5 != 1
    ]
    model = ReferenceModel(train_texts, TRIGRAM_STRENGTHS)
    expected = []
    for doc_id, text in texts.items():
        ngrams = model.ngrams(text)
        scores = (
            sum(math.log10(model.probability(g[-order:])) for g in ngrams)
            for order in (1, 3)
        )
        expected.append((doc_id, *scores))
    scores_df = queries.language_model_scores(spark, sample_data.path)
    assert_same_rows(scores_df.select("doc_id", "base_score", "score"), expected)


def test_token_counts_match_reference_unigram_tokenizer(spark, sample_data, texts):
    pieces = read_pieces(resolve_tokenizer_path(queries.TOKEN_COUNT_MODEL_FILE))
    byte_fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_fallbacks, *pieces.items()], 0, True)
    expected = [
        (
            doc_id,
            sum(len(model.tokenize(WORD_START + word)) for word in split_words(text)),
        )
        for doc_id, text in texts.items()
    ]
    counts_df = queries.unigram_token_counts(spark, sample_data.path)
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_packed_sequences_match_tokenizer_ids(spark, sample_data, token_ids):
    chunks = {
        (doc_id, start // 2048, start): [*ids, 0][start : start + 2048]
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 2048)
    }
    packed_df = queries.packed_sequences(spark, sample_data.path).drop(
        "sequence_id", "offset"
    )
    assert_same_rows(
        packed_df, [(*key, len(ids), checksum(ids)) for key, ids in chunks.items()]
    )


def test_token_files_match_tokenizer_ids(spark, sample_data, token_ids):
    starts = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected = [
        {
            "doc_id": i,
            "start": start,
            "n_tokens": len(ids) + 1,
            "ids_crc32": checksum([*ids, 1]),
        }
        for (i, ids), start in zip(token_ids.items(), starts)
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_data.path), expected)


def test_deduplication_keeps_first_occurrence_of_each_non_blank_line(
    spark, sample_data, texts
):
    def non_blank_lines(text: str | None) -> list[str]:
        return [line for line in (text or "").split("\n") if split_words(line)]

    first_seen = {}
    for doc_id, text in texts.items():
        for line in non_blank_lines(text):
            first_seen.setdefault(line, doc_id)
    rows = sorted(queries.deduplicated_lines(spark, sample_data.path).collect())
    assert [
        (line, row.doc_id) for row in rows for line in non_blank_lines(row.text)
    ] == [*first_seen.items()]
