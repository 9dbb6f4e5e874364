"""End-to-end pipeline tests on a corpus with one document designed to trigger each stage."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugebook.llm.queries import TRAINING_TOKENIZER_FILE
from gaugebook.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, split_words


def write_tables(spark, data_dir, rows: list[tuple], benchmark_text: str) -> str:
    make_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def run_on(spark, data_dir, rows: list[tuple], benchmark_text: str) -> list:
    return corpus_pipeline.run(
        spark, write_tables(spark, data_dir, rows, benchmark_text)
    ).collect()


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_text(100, 60)
    benchmark_text = generate_text(101, 15)
    clean = [(1, generate_text(1, 80)), (2, f"{generate_text(2, 40)}\n{passage}")]
    dirty = [
        (3, generate_text(3, 50).replace(" ", "### ")),
        (4, f"{passage}\n{generate_text(4, 40)}"),
        (5, generate_text(1, 80).replace(" ", "  ")),
        (6, f"{generate_text(6, 40)} {benchmark_text}"),
    ]
    retained = {
        *clean,
        (4, generate_text(4, 40)),
        *(row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 20),
    }
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(TRAINING_TOKENIZER_FILE))
    )
    expected = Counter()
    for doc_id, text in retained:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, *ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        )

    pieces = run_on(spark, tmp_path, [*clean, *dirty, *EDGE_CASE_ROWS], benchmark_text)
    packed = (
        (row["doc_id"], row["start"], *np.frombuffer(row["ids"], "<u4"))
        for row in pieces
    )
    assert Counter(packed) == expected


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert run_on(spark, tmp_path, [], "an item") == []


def test_cli_prints_row_count_and_path_for_each_output(spark, tmp_path, capsys):
    benchmark_text = generate_text(101, 15)
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (3, "short"),
        (4, generate_text(1, 30)),
    ]
    rows += [
        (5, generate_text(2, 30).replace(" ", "  ")),
        (6, f"{generate_text(6, 30)} {benchmark_text}"),
    ]
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, rows, benchmark_text), str(tmp_path / "out")]
    )

    lines = capsys.readouterr().out.splitlines()
    names, counts, paths = zip(*(line.split("\t") for line in lines))
    assert names == (*dict(corpus_pipeline.STAGES), corpus_pipeline.SEQUENCES)
    assert list(map(int, counts)) == [5, 4, 3, 2, 2, 1]
    (sequence,) = spark.read.parquet(paths[-1]).collect()
    assert sorted(piece["doc_id"] for piece in sequence["pieces"]) == [1, 2]


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_corpus_df(spark, [(1, generate_text(1, 30)), (2, "short")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    quality_stage, *_, packing_stage = corpus_pipeline.STAGES

    def failing_stage(spark, docs, data_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [quality_stage, (packing_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, input_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(quality_stage[0], failing_stage), packing_stage]
    )
    results = corpus_pipeline.run_pipeline(spark, input_dir, output_dir)
    (sequence,) = results.read([corpus_pipeline.SEQUENCES]).collect()
    assert [piece["doc_id"] for piece in sequence["pieces"]] == [1]
    paths = results.paths()
    assert (
        corpus_pipeline.run_pipeline(spark, f"{input_dir}/", output_dir).paths()
        == paths
    )

    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/other/documents.parquet")
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_pipeline(spark, f"{tmp_path}/other", output_dir)
