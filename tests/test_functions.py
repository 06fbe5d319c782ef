"""Tests for column expressions, using deliberately malformed synthetic text."""

import math

import pytest
from pyspark.sql.functions import col, year

from recolake.functions import arrays, dates, genres, numbers
from recolake.plans.split import (
    chronological_split,
    normalize_scores_per_user,
    compute_user_means,
)
from recolake.session import session_settings
from recolake.settings import SplitSettings
from tests.support import make_input_df, rows_of


def assert_function_cases(spark, column_fn, data_type, cases):
    """Check a column function against (input, expected) pairs with ANSI mode on and off."""
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    for ansi in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            results = [row[0] for row in df.select(column_fn(col("value"))).collect()]
        assert [(value, result) for (value, _), result in zip(cases, results)] == list(
            cases
        )


INVALID_NUMBER_STRINGS = [None, "", " ", "1e3", "4,5", "NaN", ".5", "5."]
INVALID_NUMBER_STRINGS += ["--5", "5\n", "\t5", "5 5", "٥", "5d"]


def test_integer_parsing_truncates_fraction(spark):
    cases = {
        " 007 ": 7,
        "12.7": 12,
        "-12.7": -12,
        "+3": 3,
        "-0.9": 0,
        "0" * 40 + "1": 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    assert_function_cases(
        spark,
        numbers.whole_number,
        "string",
        (cases | dict.fromkeys(INVALID_NUMBER_STRINGS)).items(),
    )


def test_parses_decimal_numbers(spark):
    cases = {"92.5": 92.5, " -3 ": -3.0, "1" + "0" * 30: 1e30} | dict.fromkeys(
        INVALID_NUMBER_STRINGS
    )
    assert_function_cases(spark, numbers.decimal_number, "string", cases.items())


def test_parses_genre_names(spark):
    valid = {
        "[]": [],
        " [ ]\n": [],
        """[{'id': 1, 'name': "Kid's"}, {"name": "A \\"B\\""}]""": ["Kid's", 'A "B"'],
        "[{'name': ' War'}, {'name': ' War'}, {'name': 'None'}]": [
            " War",
            " War",
            "None",
        ],
        "[{}, {'name': null}, {'name': ''}, {'Name': 'A'}, {'id': 'x', 'name': 'B'}]": [
            "B"
        ],
        "[{'more': {'name': 'inner'}, 'name': 'caf\\u00e9'}]": ["café"],
    }
    malformed = [
        *(None, "", " ", "Drama", "null", "{'name': 'Drama'}", "[{'name': 'Drama'}"),
        *(
            "[{'name': 'Drama'}]]",
            "[{'name': 'Drama'}] x",
            "[], []",
            "[{'name': 'Drama'},]",
        ),
        *(
            "[{'name': None}]",
            "[{'name': 'A'}, {'id': None, 'name': 'B'}]",
            "[{name: 'A'}]",
        ),
        *(
            "[{'name': 'A', 'more': [None]}]",
            "[{'name': 'A'}, None]",
            "[{'name': 'A', 'id': NaN}]",
        ),
        *(
            "[{'name': 'A'}, null]",
            "[{'name': 'A'}, 1]",
            "['Drama']",
            "[[{'name': 'A'}]]",
        ),
        *(
            "[{'name': 'A'}, {'name': 'B",
            "[{'name': 'A'}, {'name': ",
            "[{'name': 'A\\xa0'}]",
        ),
    ]
    assert_function_cases(
        spark, genres.genre_names, "string", (valid | dict.fromkeys(malformed)).items()
    )


def test_rating_timestamps_are_interpreted_as_utc(spark):
    cases = {0: 1970, -1: None, 946684799: 1999, 946684800: 2000, 253402300799: 9999}
    cases |= dict.fromkeys([None, 253402300800, 2**63 - 1, -(2**63)])
    assert_function_cases(
        spark, lambda ts: year(dates.utc_date(ts)), "bigint", cases.items()
    )


def test_release_year_requires_valid_iso_date(spark):
    cases = {"2000-02-29": 2000, "0001-01-01": 1, "1582-10-10": 1582}
    cases |= dict.fromkeys(
        ["1900-02-29", "0000-01-01", "2000-2-3", "2000", " 2000-01-01", None]
    )
    assert_function_cases(spark, dates.year_of_iso_date, "string", cases.items())


def test_normalizes_vectors_to_unit_length(spark):
    cases = [
        ([3.0, -4.0], [0.6, -0.8]),
        ([0.0, 0.0], [0.0, 0.0]),
        ([], []),
        (None, None),
    ]
    assert_function_cases(spark, arrays.unit_vector, "array<float>", cases)


def test_normalization_clips_outliers_and_centres_equal_scores(spark):
    rows = [(1, 0.0)] * 99 + [(1, 1000.0), (2, 0.1), (2, 0.1), (2, 0.1), (3, 7.0)]
    scores_df = spark.createDataFrame(rows, "user_id bigint, score double")
    max_df = (
        normalize_scores_per_user(scores_df, "score")
        .groupBy("user_id")
        .max("scaled_score")
    )
    assert rows_of(max_df) == [
        (1, pytest.approx(1 / (1 + math.exp(-5)))),
        (2, 0.5),
        (3, 0.5),
    ]


def test_split_keeps_train_and_test_nonempty_when_possible(spark):
    cutoffs = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 4, 10: 8, 11: 8}
    rows = [(count, movie, 3.0, None) for count in cutoffs for movie in range(count)]
    split_df = chronological_split(make_input_df(spark, "ratings", rows))
    assert (
        dict(rows_of(split_df.where("split_name = 'train'").groupBy("user_id").count()))
        == cutoffs
    )


def test_user_means_can_exclude_test_rows(spark):
    ratings_df = make_input_df(
        spark, "ratings", [(1, 1, 1.0, 1), (1, 2, 2.0, 2), (1, 3, 5.0, 3)]
    )
    settings = SplitSettings(mean_of_training_only=True)
    centred_df = chronological_split(ratings_df, settings).select("rating_norm")
    assert rows_of(centred_df) == [(-0.5,), (0.5,), (3.5,)]
    assert rows_of(compute_user_means(ratings_df, settings)) == [(1, 1.5)]
