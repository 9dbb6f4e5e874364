"""Test the distributed suffix array and line deduplication against brute-force references."""

import re
from os.path import commonprefix
from random import Random

from gaugebook.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from gaugebook.llm.prefix_doubling import rank_prefixes, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    collect_retained_docs,
)
from tests.support.settings import get_executed_plan


def reference_deduplicate(texts: list[str], min_chars: int) -> list[str]:
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        deleted = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:stop]) + "\n"
                if run in seen and len(run) >= min_chars and run.strip():
                    deleted.update(range(start, stop))
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        )
    return results


def test_suffix_order_and_lcp_lengths_match_brute_force(spark):
    rng = Random(1)
    sequences = [
        [0] * 16,
        [0] * 15 + [1],
        *(rng.choices(range(2), k=k) for k in range(1, 16)),
    ]
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    elements = spark.createDataFrame(
        [
            (position, suffix[0], len(suffix))
            for position, suffix in enumerate(suffixes)
        ],
        "position long, symbol long, remaining int",
    )
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_lengths = [
        len(commonprefix([suffixes[a], suffixes[b]])) for a, b in zip(order, order[1:])
    ]
    result = build_suffix_array(rank_prefixes(elements), elements)
    assert sorted(result.collect()) == list(
        zip(range(len(order)), order, [0, *lcp_lengths])
    )


def test_deletions_match_brute_force_and_reference_earlier_occurrence(spark):
    rng = Random(2)
    line_pool = [
        "",
        "a",
        "b",
        "bb",
        "cccé",
        "a long enough line",
        "eleven long",
        "ten chars!",
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, f"only {i} {j}"]) for j in range(rng.randint(1, 8))
        )
        for i in range(400)
    ]
    texts += ["\n".join(["xyz"] * 8), texts[7]]
    deduplicated_df = deduplicate_lines(
        make_corpus_df(spark, enumerate(texts)), min_chars=12
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(deduplicated_df).replace("ToPython", ""),
    )

    rows = sorted(deduplicated_df.collect())
    assert [row["text"] for row in rows] == reference_deduplicate(texts, 12)
    for row, run in ((row, run) for row in rows for run in row["deleted_runs"]):
        deleted_lines = texts[row["doc_id"]].split("\n")[run["first_line"] :][
            : run["n_lines"]
        ]
        source_lines = texts[run["source_doc_id"]].split("\n")[run["source_line"] :][
            : run["n_lines"]
        ]
        assert deleted_lines == source_lines
        assert (run["source_doc_id"], run["source_line"]) < (
            row["doc_id"],
            run["first_line"],
        )


def test_keeps_short_boilerplate_lines_only_in_first_document(spark):
    texts = [
        f"title {i}\nShare this page\nbody {i}\n\nmore {i}\nAd\nend {i}\n»"
        for i in range(40)
    ]
    rows = sorted(deduplicate_lines(make_corpus_df(spark, enumerate(texts))).collect())
    deduplicated_texts = [
        f"title {i}\nbody {i}\n\nmore {i}\nend {i}" for i in range(1, 40)
    ]
    assert [row["text"] for row in rows] == [texts[0], *deduplicated_texts]


def test_removes_blank_lines_only_within_duplicate_runs_containing_text(spark):
    rng = Random(3)
    line_pool = ["", "", "", " \t", "\r", "a", "b"]
    texts = [
        "\n".join(
            rng.choice([*line_pool, f"only {i} {j}"]) for j in range(rng.randint(1, 8))
        )
        for i in range(300)
    ]
    rows = sorted(deduplicate_lines(make_corpus_df(spark, enumerate(texts))).collect())
    assert [row["text"] for row in rows] == reference_deduplicate(texts, 1)


def test_filter_updates_text_drops_emptied_documents_and_preserves_edge_cases(spark):
    passage = f"{generate_text(1, 60)}\nYes."
    rows = [
        (1, f"first\n{passage}"),
        (2, f"{passage}\nsecond"),
        (3, passage),
        (4, "Yes.\nfourth"),
    ]
    docs = make_corpus_df(
        spark, [*rows, (None, f"unnamed\n{passage}"), *EDGE_CASE_ROWS]
    )
    filtered_df = drop_repeated_lines(docs)
    expected = [
        rows[0],
        (2, "second"),
        (4, "fourth"),
        (None, "unnamed"),
        *EDGE_CASE_ROWS,
    ]
    assert collect_retained_docs(filtered_df, docs) == sorted(expected, key=repr)
    assert filtered_df.where("doc_id = 2").first()["n_chars"] == len("second")
