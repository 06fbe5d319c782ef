"""Tests for landing and reading source files, using valid and malformed synthetic data."""

import random
from collections import Counter

import pytest

from recolake.queries import cleaning, ingest, streams
from recolake.session import session_settings
from recolake.sources.csv_files import (
    LINKS_LAYOUT,
    MOVIE_COLUMNS,
    MOVIES_LAYOUT,
    RATINGS,
)
from recolake.sources.lake import Lake
from recolake.stages import bronze
from recolake.stages.workspace import Workspace
from tests.made_up import START, format_catalog_csv, movie
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    rows_of,
    write_tables,
)


@pytest.fixture
def land(spark, tmp_path):
    landing = Lake(spark, str(tmp_path)).landing

    def land_files(file_name, *contents):
        files = [
            (file_id, file_name, START, content)
            for file_id, content in enumerate(contents)
        ]
        landing.land(make_input_df(spark, "csv_files", files))
        return landing

    return land_files


def test_files_land_unchanged_and_only_once(land, tmp_path, caplog):
    contents = ['a,"é"\r\n1,2', "", None, 'a,"é"\r\n1,2']
    land("ratings.csv", "an earlier delivery")
    land("ratings.csv", *contents)
    land("RATINGS.csv", "ignored")
    landed = {
        file.name: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    assert landed == {
        f"{n}.csv": text.encode() for n, text in enumerate(contents) if n != 2
    }
    assert (
        "Skipped 1 of 4 delivered files as missing, among them file 2." in caplog.text
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_catalog_fields_round_trip_through_csv(land, line_end):
    texts = [
        'a "q", b',
        "one\ntwo\r\n\r\nthree\rfour",
        " padded ",
        "ends with \\",
        '\\"',
    ]
    texts += ['"', '""', "#1", "null", "ends with\r", "\t", "😀", "long " * 300_000]
    rows = [
        dict.fromkeys(MOVIE_COLUMNS[::23], text) | {"overview": text} for text in texts
    ]
    records_df = land(
        "movies_metadata.csv", format_catalog_csv(rows, line_end)
    ).records(MOVIES_LAYOUT)
    actual_df = records_df.select("adult", "overview", "vote_count", "title")
    assert rows_of(actual_df) == sorted((text, text, text, None) for text in texts)


def test_random_catalog_files_round_trip(land):
    rng, files, expected = random.Random(0), [], []

    def format_field(field):
        unquoted = not set(field) & set('",\r\n') and rng.random() < 0.7
        return field if unquoted else '"' + field.replace('"', '""') + '"'

    for file_id in range(200):
        text = ",".join(MOVIE_COLUMNS)
        for num_fields in rng.choices([24, 24, 24, 23, 25, 0], k=6):
            tokens = ["a", " ", '"', ",", "\\", "\n", "\r\n", "\t", "é", "#", "\0"]
            fields = [
                "".join(rng.choices(tokens, k=rng.randint(0, 3)))
                for _ in range(num_fields)
            ]
            text += rng.choice(["\n", "\r\n"]) + ",".join(map(format_field, fields))
            expected += [(file_id, *(field or None for field in fields))] * (
                num_fields == 24
            )
        files.append(text + rng.choice(["", "\n", "\r\n"]))
    records_df = land("movies_metadata.csv", *files).records(MOVIES_LAYOUT)
    assert Counter(rows_of(records_df)) == Counter(expected)


def test_malformed_catalog_records_are_dropped_regardless_of_column_pruning(land):
    header, first, second = format_catalog_csv([movie(1), movie(2)]).splitlines()
    lines = [header, first + ",", first, "", first[:-1], "," * 200_000, '""' + second]
    records_df = land("movies_metadata.csv", "\n".join(lines)).records(MOVIES_LAYOUT)
    assert records_df.count() == 2
    assert rows_of(records_df.select("id", "adult")) == [("1", None), ("2", None)]


def test_malformed_quotes_do_not_affect_other_files(land):
    valid_csv = format_catalog_csv([movie(1)])
    malformed_csvs = [
        valid_csv + '"never closed,\n,,',
        valid_csv + 'stray"quote,"a"b' + "," * 22,
    ]
    records_df = land("movies_metadata.csv", *malformed_csvs, valid_csv).records(
        MOVIES_LAYOUT
    )
    assert (2, "1") in rows_of(records_df.select("file_id", "id"))


def test_rating_rows_are_padded_truncated_and_cast(land):
    text = 'h\n1,2,3.5,4\r\n\r\n  \n"1"," 2.9 ","4,5","7"\r\n1\r\n1,2,9,4,5\n,,,\nh\n1,2,x,1e3'
    records_df = RATINGS.typed(land("ratings.csv", text).records(RATINGS)).drop(
        "file_id"
    )
    assert rows_of(records_df) == [
        (1, 2, 3.5, 4),
        (1, 2, 9.0, 4),
        (1, 2, None, 7),
        (1, 2, None, None),
        (1, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_external_link_ids_remain_strings(land):
    records_df = land("links.csv", 'h\r\n01,007, 08 \r\n2,"",\r\n').records(
        LINKS_LAYOUT
    )
    assert rows_of(LINKS_LAYOUT.typed(records_df)) == [
        (0, 1, "007", " 08 "),
        (0, 2, None, None),
    ]


def test_accepts_csv_directory_as_input(spark, tmp_path):
    (tmp_path / "movies_metadata.csv").write_text(format_catalog_csv([movie(862)]))
    (tmp_path / "links.csv").write_text("movieId,imdbId,tmdbId\n1,0114709,862\n")
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n7,1,4.5,99\n7,2,1,99\n"
    )
    assert rows_of(cleaning.bronze_ratings(spark, str(tmp_path))) == [
        (7, 862, 1, 4.5, 99)
    ]


def test_csv_inputs_land_byte_for_byte_and_stages_read_landed_copies(spark, tmp_path):
    contents = {
        "movies_metadata.csv": format_catalog_csv([movie(862)]) + "too,short\n",
        "links.csv": "movieId,imdbId,tmdbId\r\n1,0114709,862\r\n",
        "ratings.csv/first part.csv": "header\n12.7,1,4.5,99\n",
        "ratings.csv/second.csv": "header\n7,1,four,99",
    }
    (tmp_path / "inputs/ratings.csv").mkdir(parents=True)
    for name, text in contents.items():
        (tmp_path / "inputs" / name).write_bytes(text.encode())
    lake = Lake(spark, str(tmp_path / "lake"))
    Workspace(spark, str(tmp_path / "inputs"), lake).land_inputs()
    copies = [file for file in (tmp_path / "lake").rglob("*.csv") if file.is_file()]
    assert sorted(file.read_bytes().decode() for file in copies) == sorted(
        contents.values()
    )
    workspace_without_inputs = Workspace(spark, str(tmp_path / "nothing"), lake)
    assert rows_of(workspace_without_inputs.read(bronze.bronze_ratings)) == [
        (12, 862, 1, 4.5, 99)
    ]


def test_csv_edge_cases_cause_no_data_loss_in_batch_or_streaming(spark, tmp_path):
    wide_line = "5,6,1,8" + "," * 200_000
    quoted_wide_line = '"5",7,1,9' + ',""' * 200_000
    files = [
        (
            1,
            "ratings.csv",
            START,
            f"\n1,2,3,4\n\t\n{wide_line}\n{quoted_wide_line}\r\n",
        ),
        (2, "links.csv", START, '\r\n1,"a\r","b\r"\r\n\t\r\n'),
        (3, "movies_metadata.csv", START, "\n\r\n" + format_catalog_csv([movie(1)])),
        (4, "movies_metadata.csv", START, " \n" + format_catalog_csv([movie(2)])),
    ]
    data_dir = write_tables(tmp_path, csv_files=files)
    ratings = [
        (1, 1, 2, 3.0, 4),
        (1, 5, 6, 1.0, 8),
        (1, 5, 7, 1.0, 9),
        (1, None, None, None, None),
    ]
    assert rows_of(ingest.read_ratings_csv(spark, data_dir)) == ratings
    assert rows_of(streams.stream_landed_ratings(spark, data_dir)) == [(1, 4, 3, 9)]
    links = [(2, 1, "a\r", "b\r"), (2, None, None, None)]
    assert rows_of(ingest.read_links_csv(spark, data_dir)) == links
    movies_df = ingest.read_movies_csv(spark, data_dir).select("file_id", "id")
    assert rows_of(movies_df) == [(3, "1"), (4, "2"), (4, "id")]
    assert_same_rows(
        ingest.infer_csv_schema(spark, data_dir),
        run_reference_sql(data_dir, "infer_csv_schema"),
    )


def test_file_split_across_partitions_skips_only_header(spark, land):
    text = "".join(f"{n},1,1,1\n" for n in range(500))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        records_df = RATINGS.typed(land("ratings.csv", text, text).records(RATINGS))
        assert rows_of(records_df.select("user_id")) == sorted(
            [(n,) for n in range(1, 500)] * 2
        )
