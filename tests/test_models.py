"""Test estimates, fits and ML models against brute-force references or holdout data."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from gaugebook.analytics import (
    estimates,
    imputation,
    notes,
    profiles,
    staff,
    strength_fits,
)
from gaugebook.distributed.effects import fit_rater_effects
from gaugebook.schema import PROPERTY_COLUMNS
from gaugebook.sources import lab
from tests.support.builders import make_results_df, specimen
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lab_data import group_by
from tests.support.plain_report import strip_whitespace
from tests.support.plain_results import (
    direction,
    all_finite,
    all_positive,
    group_strengths_by_material,
)


def held_out(text):
    return hashlib.sha256(text.encode()).hexdigest()[0] in "0123"


def make_material_specimens(**strengths):
    return [
        specimen(pellet_id=pellet, max_stress_mpa=float(value))
        for pellet, values in strengths.items()
        for value in values
    ]


def plain_clipping(rows):
    for key, values in group_strengths_by_material(rows).items():
        inliers, iterations = values, 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        if len(values) >= 5:
            yield (
                *key,
                len(values),
                len(inliers),
                iterations,
                float(inliers.mean()),
                float(inliers.std(ddof=1)),
            )


def plain_weibull(rows):
    for key, values in group_strengths_by_material(rows).items():
        values = values[values > 0]
        if len(values) < 10 or not np.ptp(values):
            continue
        x, low, high = values / values.max(), 1e-4, 1e12
        for _ in range(60):
            shape = math.sqrt(low * high)
            too_small = (
                np.average(np.log(x), weights=x**shape) - np.log(x).mean() < 1 / shape
            )
            low, high = (shape, high) if too_small else (low, shape)
        scale = float(values.max() * np.mean(x**shape) ** (1 / shape))
        yield (*key, len(values), shape, scale, scale * (-math.log(0.9)) ** (1 / shape))


def reference_profiles(rows):
    valid_rows = [
        row
        for row in rows
        if row["extrusion_id"] and all_positive(row, *profiles.PROFILE_COLUMNS)
    ]
    return {
        key: np.log(
            [[row[name] for name in profiles.PROFILE_COLUMNS] for row in group]
        ).mean(axis=0)
        for key, group in group_by(valid_rows, lambda row: row["extrusion_id"]).items()
        if len(group) >= 5
    }


def reference_bias(rows):
    """Fit film and operator effects by alternating least squares, converging to the joint minimum."""
    rows = [
        r
        for r in rows
        if r["extrusion_id"] and direction(r) and all_positive(r, "max_stress_mpa")
    ]
    rows = [r for r in rows if strip_whitespace(r["user_initials"])]
    operators, operator_idx = np.unique(
        [strip_whitespace(r["user_initials"]).upper() for r in rows],
        return_inverse=True,
    )
    _, film_idx = np.unique(
        [direction(r) + r["extrusion_id"] for r in rows], return_inverse=True
    )
    y = np.log([row["max_stress_mpa"] for row in rows])
    effects = np.zeros(len(operators))
    for _ in range(3_000):
        film_effects = np.bincount(film_idx, y - effects[operator_idx]) / np.bincount(
            film_idx
        )
        effects = np.bincount(operator_idx, y - film_effects[film_idx]) / (
            np.bincount(operator_idx) + 10
        )
        effects -= effects.mean()
    return zip(
        operators.tolist(), np.bincount(operator_idx).tolist(), np.exp(effects).tolist()
    )


EDGE_CASE_MATERIALS = make_material_specimens(
    constant=[0.1] * 12,
    constant_but_one=[0.1] * 400 + [0.2],
    weak_one=[20] * 400 + [0.001],
    far_outlier=[*np.linspace(20, 20.001, 30), 1e15],
    many_clips=[*np.linspace(1, 2, 20), *(10.0**power for power in range(1, 60))],
    tiny_scatter=1e6 + np.arange(12) / 100,
)


def test_sigma_clipping(spark, data):
    clipped_df = strength_fits.sigma_clipped_strength(spark, data.path)
    assert_same_rows(clipped_df, plain_clipping(data.results))


def test_weibull_fit(spark, data):
    assert_same_rows(
        strength_fits.weibull_strength_fit(spark, data.path),
        plain_weibull(data.results),
    )


def test_fits_handle_numerical_edge_cases(spark):
    results_df = make_results_df(spark, EDGE_CASE_MATERIALS)
    assert_same_rows(
        strength_fits.clip_strengths(results_df), plain_clipping(EDGE_CASE_MATERIALS)
    )
    assert_same_rows(
        strength_fits.fit_weibull(results_df), plain_weibull(EDGE_CASE_MATERIALS), 1e-6
    )


def test_sigma_clipping_handles_extreme_magnitudes(spark):
    baseline = np.linspace(20, 23, 31)
    rows = make_material_specimens(
        huge=baseline * 1e306,
        tiny=baseline * 1e-300,
        both_sides=[*baseline, -1e200, 1e200],
        zeros=[0] * 31,
    )
    clipped = strength_fits.clip_strengths(make_results_df(spark, rows)).collect()
    scales = {"huge": 1e306, "tiny": 1e-300, "both_sides": 1, "zeros": 0}
    assert {row.pellet_id: (row.kept, row.mean, row.sd) for row in clipped} == {
        pellet: pytest.approx(
            (31, 21.5 * scale, baseline.std(ddof=1) * scale), rel=1e-9, abs=0
        )
        for pellet, scale in scales.items()
    }


@pytest.mark.parametrize(
    "fit, plain",
    [
        (strength_fits.clip_strengths, plain_clipping),
        (strength_fits.fit_weibull, plain_weibull),
    ],
)
def test_fits_match_reference_when_groups_exceed_array_limit(
    spark, odd_data, fit, plain
):
    results_df = lab.specimen_results(spark, odd_data.path)
    assert_same_rows(fit(results_df, array_values=60), plain(odd_data.results))


def test_operator_bias(spark, data):
    assert_same_rows(
        staff.operator_bias(spark, data.path), reference_bias(data.results), 1e-8
    )


def test_rater_effects_raise_on_non_convergence(spark, odd_data):
    results_df = lab.specimen_results(spark, odd_data.path)
    with pytest.raises(RuntimeError, match="converge"):
        fit_rater_effects(
            results_df,
            ["extrusion_id"],
            "user_initials",
            results_df["sample"],
            1,
            max_steps=1,
        )


def test_percentile_rank_error_is_within_one_percent(spark, data):
    expected = {
        (pellet, name): values
        for pellet, rows in group_by(data.results, lambda row: row["pellet_id"]).items()
        for name in PROPERTY_COLUMNS
        if pellet
        and (values := sorted(row[name] for row in rows if all_finite(row, name)))
    }
    rows = estimates.approx_property_percentiles(spark, data.path).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(v) for key, v in expected.items()
    }
    for row in rows:
        for q, value in zip((0.05, 0.5, 0.95), row[3:]):
            min_rank = max(1, math.floor((q - 0.01) * row.n))
            max_rank = math.ceil((q + 0.01) * row.n)
            assert value in expected[row[:2]][min_rank - 1 : max_rank]


def test_monthly_coverage(spark, data):
    by_month = group_by(data.results, lambda row: f"{row['processed_at']:%Y-%m}")
    estimated = sorted(estimates.approx_monthly_coverage(spark, data.path).collect())
    seen_extrusions = set()
    assert [row[:2] for row in estimated] == [
        (key, len(by_month[key])) for key in sorted(by_month)
    ]
    for month, _, *counts in estimated:
        columns = ("pellet_id", "extrusion_id", "source_file")
        ids = [{row[name] for row in by_month[month]} - {""} for name in columns]
        seen_extrusions |= ids[1]
        assert counts == pytest.approx(
            [*map(len, ids), len(seen_extrusions)], rel=0.05, abs=2
        )


def test_high_cardinality_coverage_ignores_order_and_duplicates(spark):
    id_exprs = [
        f"string(id) AS {name}" for name in ("pellet_id", "extrusion_id", "source_file")
    ]
    df = spark.range(0, 80_000, 1, 1).selectExpr(
        "timestamp_seconds(0) AS processed_at", *id_exprs
    )
    baseline = estimates.estimate_coverage(df).first()[2:]
    assert baseline == pytest.approx([80_000] * 4, rel=0.05)
    assert (
        estimates.estimate_coverage(df.union(df).repartition(3)).first()[2:] == baseline
    )


def test_frequent_notes(spark, data):
    counts = Counter(
        filter(None, (" ".join(r["notes"].lower().split()) for r in data.results))
    )
    reported = dict(notes.approx_frequent_notes(spark, data.path).collect())
    total = counts.total()
    assert {
        note for note, count in counts.items() if count >= 0.005 * total
    } <= reported.keys()
    for note, occurrences in reported.items():
        assert counts[note] >= 0.004 * total
        assert abs(occurrences - counts[note]) <= 0.001 * total


def test_frequent_notes_when_cardinality_exceeds_sketch_capacity(spark):
    note_expr = "CASE WHEN id % 1000 < 5 THEN 'often' WHEN id % 1000 < 8 THEN 'rare' ELSE string(id) END"
    frequent_df = notes.find_frequent_notes(
        spark.range(300_000).selectExpr(f"{note_expr} AS notes")
    )
    assert dict(frequent_df.collect()) == {"often": pytest.approx(1_500, abs=300)}


def test_note_topics_identify_notes_associated_with_low_strength(spark):
    cases = [("", 20)] * 9 + [
        (" ", 10),
        ("SLID out of jaw", 10),
        ("slipped, edge nick", 5),
    ]
    cases += [("edge nick", 20), ("Edge  nick", None), ("no slip", 20), ("not ok", 20)]
    rows = [specimen(notes=note, max_stress_mpa=strength) for note, strength in cases]
    assert_same_rows(
        notes.relate_notes_to_strength(make_results_df(spark, rows)).drop("family"),
        [
            ("no note", "", 10, 10, 1, 0.5**0.1, 0.1, 1.0),
            ("slipped in the grips", "slid out of jaw", 2, 2, 2, 0.125**0.5, 1.0, 10.0),
            ("damaged edge", "edge nick", 3, 2, 1, 0.5, 0.5, 5.0),
            ("unclassified", "no slip", 2, 2, 0, 1.0, 0.0, 0.0),
        ],
    )


def test_note_topics_handle_negation_word_boundaries_order_and_new_words(spark):
    topic_by_note = {
        "did not slip": "unclassified",
        "without bubbles": "unclassified",
        "didn't tear or slide": "unclassified",
        "see folder 3": "folder",
        "jaw break": "broke at the grips",
        "snapped inside the lower clamp": "broke at the grips",
        "no gels but some slippage": "slipped in the grips",
        "wasn't aligned": "misaligned",
        "corner folded over": "curl or wrinkle",
        "smells burnt": "burnt",
        "burnt corner": "burnt",
    }
    # Repeat note i 2**i times so each topic's count uniquely identifies the notes assigned to it.
    rows = [
        specimen(notes=note)
        for i, note in enumerate(topic_by_note)
        for _ in range(2**i)
    ]
    topics_df = notes.relate_notes_to_strength(make_results_df(spark, rows))
    expected = Counter(topic_by_note[row["notes"]] for row in rows)
    assert_same_rows(topics_df.select("topic", "specimens"), expected.items())


def test_negation_scope_with_conjunctions_and_free_suffix(spark):
    topic_by_note = {
        "bubble-free": "unclassified",
        "pinhole free": "unclassified",
        "free of gels and bubbles": "unclassified",
        "no bubbles and slipped in the grips": "slipped in the grips",
        "slipped free": "slipped in the grips",
        "not tacky and not aligned": "misaligned",
    }
    rows = [
        specimen(notes=note)
        for i, note in enumerate(topic_by_note)
        for _ in range(2**i)
    ]
    topics_df = notes.relate_notes_to_strength(make_results_df(spark, rows))
    expected = Counter(topic_by_note[row["notes"]] for row in rows)
    assert_same_rows(topics_df.select("topic", "specimens"), expected.items())


def test_every_recurring_word_can_become_a_topic(spark):
    # Use synthetic words that match no predefined topic.
    words = [f"mark{a}{b}" for a in "abcde" for b in "abcdefgh"]
    note_texts = [
        *words,
        *words,
        "markeh markeg",
        "markaa zone",
        *["zone"] * 3,
        "unique",
    ]
    rows = [specimen(notes=note) for note in note_texts]
    topics_df = notes.relate_notes_to_strength(make_results_df(spark, rows))
    expected = dict.fromkeys(words, 2) | {"markeg": 3, "zone": 4, "unclassified": 1}
    assert_same_rows(topics_df.select("topic", "specimens"), expected.items())


def test_most_notes_are_classified(spark, sample_data):
    topic_counts = {
        row.topic: row.specimens
        for row in notes.note_topics(spark, sample_data.path).collect()
    }
    note_count = sum(
        bool(strip_whitespace(row["notes"])) for row in sample_data.results
    )
    assert topic_counts["no note"] == len(sample_data.results) - note_count
    assert topic_counts["unclassified"] < 0.15 * note_count


def test_similar_extrusions_are_exact_nearest_neighbours(spark, data):
    points = reference_profiles(data.results)
    all_points = np.array(list(points.values()))
    neighbours = group_by(
        sorted(profiles.similar_extrusions(spark, data.path).collect()), lambda r: r[0]
    )
    assert neighbours.keys() == points.keys()
    for key, rows in neighbours.items():
        nearest_distances = np.sort(np.linalg.norm(all_points - points[key], axis=1))[
            1:6
        ]
        true_distances = [
            np.linalg.norm(points[row.neighbour_id] - points[key]) for row in rows
        ]
        assert [row.place for row in rows] == [1, 2, 3, 4, 5]
        assert len({key, *(row.neighbour_id for row in rows)}) == 6
        assert np.allclose(
            [row.distance for row in rows],
            [nearest_distances, true_distances],
            atol=1e-9,
        )


def test_clusters_converge_with_low_inertia(spark, data):
    profiles_by_id = reference_profiles(data.results)
    rows = profiles.cluster_extrusions(spark, data.path).collect()
    assert sorted(row.extrusion_id for row in rows) == sorted(profiles_by_id)
    points = np.array([profiles_by_id[row.extrusion_id] for row in rows])
    labels = np.array([row.cluster_no - 1 for row in rows])
    assert set(labels) == set(range(5))

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    distances = compute_centroid_distances(labels)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.allclose([row.distance for row in rows], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99

    rng = np.random.default_rng(0)
    for _ in range(40):
        reference_distances = np.linalg.norm(
            points[:, None] - rng.choice(points, 5, replace=False), axis=2
        )
        for _ in range(20):
            reference_distances = compute_centroid_distances(
                reference_distances.argmin(axis=1)
            )
        assert (assigned_distances**2).sum() <= 1.1 * (
            reference_distances.min(axis=1) ** 2
        ).sum()


def test_principal_components(spark, data):
    valid_rows = [row for row in data.results if all_positive(row, *PROPERTY_COLUMNS)]
    log_values = np.log(
        [[row[name] for name in PROPERTY_COLUMNS] for row in valid_rows]
    )
    _, eigenvalues, eigenvectors = np.linalg.svd(np.corrcoef(log_values.T))
    expected = [
        (index + 1, name, loading, eigenvalues[index] / 6, len(log_values))
        for index, vector in enumerate(eigenvectors[:3])
        for name, loading in zip(
            PROPERTY_COLUMNS, vector * np.sign(max(vector, key=abs))
        )
    ]
    assert_same_rows(profiles.property_components(spark, data.path), expected)


def test_pca_is_empty_when_a_property_is_constant(spark, odd_data):
    rows = [row | {"max_load_n": 0.1} for row in odd_data.results]
    assert profiles.find_principal_components(make_results_df(spark, rows)).isEmpty()


def test_imputed_toughness_beats_median_baseline_on_holdout_films(spark, data):
    rows = collect_rows(imputation.impute_toughness(spark, data.path))
    assert all(all_positive(row, "predicted_mpa") for row in rows)
    by_role = group_by(rows, lambda row: row["role"])
    baseline = np.median([row["toughness_mpa"] for row in by_role["train"]])
    error = np.median(
        [abs(r["predicted_mpa"] / r["toughness_mpa"] - 1) for r in by_role["test"]]
    )
    assert (
        error
        <= np.median([abs(baseline / r["toughness_mpa"] - 1) for r in by_role["test"]])
        / 3
    )

    def expected_role(row):
        split = "test" if held_out(row["extrusion_id"]) else "train"
        return split if all_positive(row, "toughness_mpa") else "impute"

    valid_rows = [
        row for row in data.results if all_positive(row, "max_stress_mpa", "break_pct")
    ]
    expected = Counter(
        (row["source_file"], row["sample"], expected_role(row)) for row in valid_rows
    )
    assert (
        Counter((row["source_file"], row["sample"], row["role"]) for row in rows)
        == expected
    )


def test_holdout_toughness_does_not_leak_into_predictions(spark, odd_data):
    def collect_predictions(rows):
        predictions_df = imputation.predict_toughness(make_results_df(spark, rows))
        return collect_rows(
            predictions_df.select("source_file", "sample", "predicted_mpa")
        )

    perturbed_rows = [
        r | {"toughness_mpa": 1e6} if held_out(r["extrusion_id"]) else r
        for r in odd_data.results
    ]
    assert_same_rows(
        collect_predictions(perturbed_rows), collect_predictions(odd_data.results)
    )


def test_direction_classifier_auc_on_holdout_reports(spark, data):
    rows = collect_rows(imputation.predict_test_direction(spark, data.path))
    assert all(0 <= row["md_probability"] <= 1 for row in rows)
    scores = group_by(rows, lambda row: (row["role"], row["direction"]))
    md_scores, td_scores = (
        np.sort([r["md_probability"] for r in scores["test", d]]) for d in ("MD", "TD")
    )
    assert np.searchsorted(td_scores, md_scores).mean() / len(td_scores) >= 0.8

    def expected_role(row):
        return (
            "fill"
            if not direction(row)
            else "test" if held_out(row["source_file"]) else "train"
        )

    valid_rows = [
        row for row in data.results if all_positive(row, *profiles.PROFILE_COLUMNS)
    ]
    expected = Counter(
        (row["source_file"], direction(row), expected_role(row)) for row in valid_rows
    )
    assert (
        Counter((row["source_file"], row["direction"], row["role"]) for row in rows)
        == expected
    )


def test_models_handle_constant_features_and_labels(spark):
    rows = [
        specimen(extrusion_id=f"E{index}", source_file=f"{index}.csv")
        for index in range(8)
    ]
    results_df = make_results_df(spark, rows)
    predicted = [
        row.predicted_mpa for row in imputation.predict_toughness(results_df).collect()
    ]
    assert predicted == pytest.approx([7.9] * 8)
    assert all(
        row.md_probability > 0.5
        for row in imputation.predict_direction(results_df).collect()
    )
