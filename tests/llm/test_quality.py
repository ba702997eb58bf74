"""Test text statistics against pure Python, and the robust covariance fit against NumPy with injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ratebook.llm.quality import evaluate_quality, text_statistics
from ratebook.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import documents, edge_case_rows, prose, words


def _reference_statistics(text: str) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count, uppercase_count = sum(map(text.count, "#*$%&|<>")), sum(
        map(str.isupper, text)
    )
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        uppercase_count,
    )


def test_statistics_match_reference_and_use_no_python_udfs(spark):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices("ab  \n", k=n))) for n in range(150)
    ]

    statistics_df = text_statistics(documents(spark, rows))

    assert_same_rows(
        statistics_df,
        [(doc_id, *_reference_statistics(text or "")) for doc_id, text in rows],
    )
    assert not re.search("Python|Pandas|MapInArrow", physical_plan(statistics_df))


def test_robust_fit_ignores_outlier_cluster_and_matches_numpy_concentration_step(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 0.25]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 3_000),
            rng.normal(9, 0.3, (900, 3)),
        ]
    )
    points_df = spark.createDataFrame(
        [(["a"], point) for point in points.tolist()],
        "peers array<string>, point array<double>",
    )

    fit = fit_robust_covariance(
        points_df, floors=[0.01] * 3, support=0.7, min_group=10
    ).first()

    centre = np.array(fit.centre)
    precision = np.reshape(fit.precision, (3, 3))
    distances = np.einsum("ni,ij,nj->n", points - centre, precision, points - centre)
    support_points = points[np.argsort(distances)[: int(0.7 * len(points))]]
    scatter = np.linalg.inv(precision)
    expected = np.cov(support_points.T)
    assert np.allclose(centre, support_points.mean(0), atol=0.02) and np.allclose(
        centre, [1, 2, 3], atol=0.1
    )
    assert np.allclose(
        scatter / np.trace(scatter), expected / np.trace(expected), atol=0.01
    )
    assert (
        distances[3_000:].min()
        > chi_square_quantile(1 - 1e-6, 3)
        > distances[:3_000].max()
    )


def test_quality_model_falls_back_from_source_to_language_to_global(spark):
    rng = random.Random(3)

    def make_table_text() -> str:
        return "| ".join(words(rng, rng.randint(60, 300)))

    rows = [(n, prose(rng, rng.randint(50, 900)), "aa", "news") for n in range(150)]
    rows += [(200 + n, make_table_text(), "aa", None) for n in range(60)]
    cases = {
        "table among news": (make_table_text(), "aa", "news"),
        "shouting": (prose(rng, 200).upper(), "aa", "news"),
        "very long": (prose(rng, 30_000), "aa", "news"),
        "prose among tables": (prose(rng, 200), "aa", None),
        "rare source": (prose(rng, 200), "aa", "blog"),
        "table of rare language": (make_table_text(), None, "blog"),
    }
    rows += [(300 + n, *row) for n, row in enumerate(cases.values())]

    results_by_id = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }

    assert all(row.kept for doc_id, row in results_by_id.items() if doc_id < 300)
    assert {
        name: (results_by_id[300 + n].kept, results_by_id[300 + n].fitted_on)
        for n, name in enumerate(cases)
    } == {
        "table among news": (False, ["aa", "news"]),
        "shouting": (False, ["aa", "news"]),
        "very long": (True, ["aa", "news"]),
        "prose among tables": (False, ["aa", None]),
        "rare source": (True, ["aa"]),
        "table of rare language": (False, []),
    }


@pytest.mark.parametrize(
    ("distinct", "repeated", "fails"),
    [(49, 0, True), (50, 0, False), (30, 30, False), (30, 31, True)],
)
def test_base_rule_boundaries_and_fit_on_identical_rows(
    spark, distinct, repeated, fails
):
    text = " ".join([f"w{n}" for n in range(distinct)] + ["again"] * repeated)

    result_df = evaluate_quality(documents(spark, [(1, text)] * 3))

    assert_same_rows(
        result_df.selectExpr("base_failed", "kept", "distance IS NULL"),
        [(fails, not fails, fails)] * 3,
    )


def test_evaluates_every_edge_case_row(spark):
    results = evaluate_quality(documents(spark, edge_case_rows())).collect()

    assert len(results) == len(edge_case_rows())
    assert [row.n_words for row in results if row.kept is not False] == [60_000]
