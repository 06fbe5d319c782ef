"""Score document toxicity with ordinal regression on bag-of-words features.

All grades share one weight per term and differ only in the threshold applied to the linear score.
Rare grades therefore benefit from all training examples, and cumulative probabilities never cross.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    make_valid_utf8,
    sort_array,
    sqrt,
    stddev_pop,
    xxhash64,
)

from recolake.llm.corpus import (
    TEXT_BATCH_BYTES,
    document_id,
    repartition_if_small,
    split_batches,
    text_or_empty,
)
from recolake.llm.ordinal import (
    SparseMatrix,
    exceedance_probability,
    fit_cumulative_link,
)
from recolake.llm.terms import count_terms, build_term_vectors
from recolake.sources.files import Location
from recolake.sources.scratch import Written, write_scratch

# Typical document length in terms, used for length normalization.
REFERENCE_DOC_LENGTH = 250


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a severity model."""

    # Maximum number of training labels, sampled by a hash of the document id.
    max_labels: int = 50_000
    # Features are the top terms, ranked by the z-score of their documents' mean grade.
    max_features: int = 2048
    min_z_score: float = 3.5
    # Minimum effect size, in standard deviations above the mean grade. Excludes common words.
    min_effect: float = 0.25
    lasso: float = 0.1
    ridge: float = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: term weights, ascending grades, and thresholds between adjacent grades."""

    terms: pa.StringArray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        params = json.loads(Location.of(spark, path).read_text())
        return cls(
            pa.array(list(params["weights"]), pa.string()),
            np.array(list(params["weights"].values()), np.float64),
            np.array(params["grades"], np.int64),
            np.array(params["thresholds"], np.float64),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file so that later runs score consistently."""
        params = {
            "grades": self.grades.tolist(),
            "thresholds": self.thresholds.tolist(),
            "weights": dict(zip(self.terms.to_pylist(), self.weights.tolist())),
        }
        Location.of(spark, path).create_text(
            json.dumps(params, indent=1, ensure_ascii=False)
        )

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        term_counts = count_terms(texts)
        feature_ids = np.asarray(
            pc.index_in(term_counts.vocabulary, self.terms).fill_null(-1)
        )[term_counts.terms]
        rows = term_counts.rows[feature_ids >= 0]
        counts = term_counts.counts[feature_ids >= 0]
        values = _feature_values(counts, term_counts.text_lengths[rows])
        scores = SparseMatrix(
            rows, feature_ids[feature_ids >= 0], values, len(texts)
        ).times(self.weights)
        exceedance_probs = exceedance_probability(scores[:, None], self.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        return pa.StructArray.from_arrays(
            [
                grade_probs @ self.grades,
                self.grades[(exceedance_probs > 0.5).sum(axis=1)],
                grade_probs[:, self.grades > 0].sum(axis=1),
            ],
            ["expected_severity", "grade", "toxic_probability"],
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    escalate_at: Sequence[int] = (),
) -> SeverityModel:
    """Fit a model to `labels` (`doc_id`, `grade`), where 0 is clean and higher is more severe.

    Use `escalate_at` to refine binary labels: a toxic document's grade increases by one for each
    threshold that its count of abusive term occurrences reaches. Abusive terms are those with a
    positive weight in an initial fit on the original labels.

    Null labels and labels with no matching document are dropped. A document with multiple labels
    takes the highest grade, and texts are deduplicated within each grade. If only one grade
    occurs, the model always predicts it; with no labels, it predicts grade 0.
    """
    examples = _build_training_examples(docs, labels, config.max_labels)
    terms = _select_feature_terms(examples, config)
    features, counts, grades = _build_design_matrix(examples.frame, terms)

    def fit(grades: np.ndarray) -> SeverityModel:
        unique_grades, levels = np.unique(grades, return_inverse=True)
        if len(unique_grades) < 2:
            constant_grade = np.array([unique_grades.max(initial=0)])
            return SeverityModel(
                terms, np.zeros(len(terms)), constant_grade, np.zeros(0)
            )
        weights, thresholds = fit_cumulative_link(
            features, len(terms), levels, config.lasso, config.ridge
        )
        return SeverityModel(terms, weights, unique_grades, thresholds)

    model = fit(grades)
    if not escalate_at:
        return model
    abusive_counts = np.bincount(
        features.rows, counts * (model.weights > 0)[features.columns], len(grades)
    )
    return fit(
        grades
        + (grades > 0)
        * np.searchsorted(sorted(escalate_at), abusive_counts, side="right")
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_severity`, median `grade`, `toxic_probability` and `toxic`.

    A row is toxic if the probability of a grade above 0 is at least `threshold`. Null or empty
    text is scored like text with no in-vocabulary terms.
    """
    texts = repartition_if_small(docs.select(document_id(), "text"))
    scored = texts.select("doc_id", _predict_severity(model).alias("predicted"))
    is_toxic = col("predicted.toxic_probability") >= threshold
    return scored.select("doc_id", "predicted.*", is_toxic.alias("toxic"))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic."""
    return repartition_if_small(docs).where(
        _predict_severity(model)["toxic_probability"] < threshold
    )


def _predict_severity(model: SeverityModel) -> Column:
    @arrow_udf("expected_severity double, grade bigint, toxic_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], TEXT_BATCH_BYTES)
        return pa.concat_arrays([model.predict(batch["text"]) for batch in batches])

    return predict(make_valid_utf8(text_or_empty()))


def _feature_values(counts: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Log-scale and length-normalize term counts, as long texts have more incidental matches."""
    return np.log2(1 + counts) / np.sqrt(1 + text_lengths / REFERENCE_DOC_LENGTH)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> Written:
    """Materialize term vectors and grades for at most `max_labels` distinct labelled texts."""
    valid_labels = labels.select(document_id(), col("grade").cast("bigint")).dropna()
    doc_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = doc_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = docs.select(document_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    vectors = build_term_vectors(texts.select("text", "grade").distinct(), "grade")
    return write_scratch(vectors, mean=avg("grade"), spread=stddev_pop("grade"))


def _select_feature_terms(examples: Written, config: TrainingConfig) -> pa.StringArray:
    mean = examples.metrics["mean"]
    stddev = examples.metrics["spread"]
    if not stddev:
        return pa.array([], pa.string())
    effect = (avg("grade") - mean) / stddev
    ranked_terms = (
        examples.frame.select("grade", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            effect.alias("effect"),
            F.round(effect * sqrt(count("*")), 9).alias("z_score"),
        )
        .where(col("effect") >= config.min_effect)
        .where(col("z_score") >= config.min_z_score)
        .orderBy(desc("z_score"), "term")
    )
    return pa.array(
        [row.term for row in ranked_terms.take(config.max_features)], pa.string()
    )


def _build_design_matrix(
    examples: DataFrame, terms: pa.StringArray
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, its raw term counts, and the grades in deterministic order."""
    vocabulary = terms.to_pylist()
    entries = F.filter(
        arrays_zip("terms", "counts"), lambda entry: entry["terms"].isin(vocabulary)
    )
    projected = examples.select("grade", "length", sort_array(entries).alias("cells"))
    table = projected.withColumn("order", xxhash64("*")).toArrow().sort_by("order")
    rows = np.asarray(pc.list_parent_indices(table["cells"]), np.int64)
    flat_entries = pc.list_flatten(table["cells"])
    columns = np.asarray(
        pc.index_in(pc.struct_field(flat_entries, "terms"), terms), np.int64
    )
    counts = np.asarray(pc.struct_field(flat_entries, "counts"), np.int64)
    values = _feature_values(counts, np.asarray(table["length"], np.int64)[rows])
    grades = np.asarray(table["grade"], np.int64)
    return SparseMatrix(rows, columns, values, len(table)), counts, grades
