import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from recolake.llm.corpus import read_table
from recolake.llm.ordinal import SparseMatrix, fit_cumulative_link
from recolake.llm.queries import ESCALATION_THRESHOLDS
from recolake.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    drop_toxic,
    fit_severity_model,
    score_toxicity,
)
from recolake.operators.frames import create_small_dataframe
from tests.llm.made_up import (
    documents,
    sort_rows,
    generate_text,
    add_edge_case_rows,
    words,
)
from tests.support import rows_of

# Placeholders for abusive words.
INSULTS = ["grawlix", "quimp", "jarn", "nittle"]


def make_toxic_text(seed, grade):
    insults = random.Random(seed).choices(INSULTS, k=[0, 2, 8, 30][grade])
    return " ".join(words(100, seed) + insults)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def graded(spark):
    rows = add_edge_case_rows([(n, make_toxic_text(n, n % 4)) for n in range(400)])
    label_rows = [
        *((n, n % 4) for n in range(400)),
        (3, 0),
        (4, None),
        (None, 3),
        (-1, 3),
    ]
    return documents(spark, rows), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(graded):
    return fit_severity_model(*graded)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, 0.5, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    matrix = rng.normal(size=(8000, 3))
    levels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseMatrix(*np.nonzero(matrix), matrix.ravel(), len(matrix))
    fitted = fit_cumulative_link(features, 3, levels, lasso=0, ridge=0)
    np.testing.assert_allclose(fitted, [weights, thresholds], atol=0.12)


def test_predicts_grades_of_held_out_documents(spark, model):
    held_out = documents(
        spark, [(n, make_toxic_text(n, n % 4)) for n in range(1000, 1200)]
    )
    scored = score_toxicity(held_out, model).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) > 0.97
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in scored]) < 0.1
    )
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in scored)


def test_save_and_load_preserves_predictions(spark, graded, model, tmp_path):
    path = str(tmp_path / "severity.json")
    docs = graded[0]
    model.save(spark, path)
    loaded = SeverityModel.load(spark, path)
    assert rows_of(score_toxicity(docs, loaded)) == rows_of(score_toxicity(docs, model))


def test_drop_toxic_scans_full_text_and_preserves_clean_rows(spark, model):
    clean = add_edge_case_rows([(n, generate_text(100, n)) for n in range(10)])
    toxic_suffix_row = (50, f"{generate_text(200_000, 1)} {' '.join(INSULTS * 500)}")
    docs = documents(spark, [*clean, toxic_suffix_row, (51, make_toxic_text(51, 2))])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.schema == docs.schema and rows_of(
        filtered_df.select("doc_id", "text")
    ) == sort_rows(clean)


def test_label_sampling_and_fit_are_independent_of_row_order(graded, model):
    docs, labels_df = graded
    config = TrainingConfig(max_labels=250)
    model_a, model_b = (
        fit_severity_model(docs.repartition(n), labels_df, config) for n in (1, 5)
    )
    assert model_a.terms == model_b.terms and np.array_equal(
        model_a.weights, model_b.weights
    )
    assert not np.array_equal(model_a.thresholds, model.thresholds)


@pytest.mark.parametrize(
    "given, grade", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 2), (1, 2)], 2)]
)
def test_empty_or_single_class_labels_predict_constant_grade(spark, given, grade):
    docs = documents(spark, [(0, "one text"), (1, None)])
    scored = score_toxicity(docs, fit_severity_model(docs, labels(spark, given)))
    assert rows_of(scored) == [
        (n, grade, grade, float(grade > 0), grade > 0) for n in (0, 1)
    ]


def test_predicts_base_rate_without_informative_terms(spark):
    docs = documents(spark, [(0, "one"), (1, "two"), (2, None), (3, "four")])
    model = fit_severity_model(
        docs, labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0)]), escalate_at=[4]
    )
    probabilities = [
        row.toxic_probability for row in score_toxicity(docs, model).collect()
    ]
    assert probabilities == pytest.approx([0.25] * 4, abs=0.01)


def test_accuracy_on_held_out_sample_labels(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    model = fit_severity_model(
        docs, labels_df.where("doc_id % 4 > 0"), escalate_at=ESCALATION_THRESHOLDS
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    true_grades = dict(labels_df.where("doc_id % 4 = 0").collect())
    scored = [
        row
        for row in score_toxicity(docs, model).collect()
        if row.doc_id in true_grades
    ]
    assert np.mean([row.toxic for row in scored if not true_grades[row.doc_id]]) < 0.03
    assert np.mean([row.toxic for row in scored if true_grades[row.doc_id]]) > 0.5
