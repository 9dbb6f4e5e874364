"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Stage
output is written to Parquet and read back, so losing an executor never recomputes an earlier stage.
Every stage except the last preserves its input columns, including any extra ones. No stage
truncates long texts, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugebook.folders import Folder, materialize, release
from gaugebook.llm import corpus
from gaugebook.llm.decontamination import drop_contaminated
from gaugebook.llm.line_dedup import drop_repeated_lines
from gaugebook.llm.packing import assemble_sequences, pack_pieces
from gaugebook.llm.quality import drop_low_quality
from gaugebook.llm.queries import build_training_pieces
from gaugebook.llm.simhash import SimHashConfig, drop_near_duplicates
from gaugebook.session import build_session
from gaugebook.sinks.parts import PartStore

SEQUENCES = "sequences"

_INPUT_MARKER = "_input"


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts fail the rules. Rows without a source are checked against the rules only.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove runs of lines that already occurred, and drop documents with no other content.

    Null and empty texts pass through, null ids sort last, and duplicate rows get the same text.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Exact duplicates also form a cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain benchmark text, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.benchmark(spark, data_dir))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its token `ids`.

    A null or empty text becomes a single end token. `assemble_sequences` concatenates the pieces.
    """
    packed = pack_pieces(build_training_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = corpus.documents(spark, data_dir)
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> PartStore:
    """Write each stage's output to `out_dir` under the stage name, then write `SEQUENCES`.

    An interrupted job resumes after its last completed stage, so the input documents must not
    change between runs. Raises ValueError if `out_dir` holds results for a different `data_dir`.
    """
    out_folder = Folder(spark, out_dir)
    input_path = Folder(spark, data_dir).qualified().path.rstrip("/")
    store = PartStore(out_folder)
    docs = corpus.documents(spark, data_dir)
    completed_stages = store.paths()
    if not completed_stages:
        out_folder.write_text(_INPUT_MARKER, input_path)
    elif (previous_input_path := out_folder.read_text(_INPUT_MARKER)) != input_path:
        raise ValueError(f"{out_dir} holds results for {previous_input_path}")

    for name, stage in STAGES:
        if name not in completed_stages:
            store.write(name, stage(spark, docs, data_dir))
        docs = store.read([name])
    if SEQUENCES not in completed_stages:
        store.write(SEQUENCES, assemble_sequences(docs))
    return store


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and print the row count and path of each output."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="the folder for the results; give it again to resume"
    )
    args = parser.parse_args(argv)
    store = run_pipeline(build_session(), args.data_dir, args.out_dir)
    output_paths = store.paths()
    for name in [*dict(STAGES), SEQUENCES]:
        print(name, store.read([name]).count(), output_paths[name], sep="\t")


if __name__ == "__main__":
    main()
