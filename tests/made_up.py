"""Small synthetic input tables with data skew and intentionally corrupted values."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from recolake.sources.csv_files import MOVIE_COLUMNS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
START = datetime(2025, 1, 1)
HOT_USER = 7

GENRES = [
    "Drama",
    "drama",
    "War",
    "Kid's",
    "Comédie",
    "Others",
    "Sci Fi",
    " Noir",
    "日本",
    "😀",
]
WORDS = (
    ["é" + "a" * n for n in range(4)]
    + [c * n for c in "bcdfgh" for n in range(1, 6)]
    + ["映画"]
)

MALFORMED_GENRES = [
    *(None, "", "[]", "Drama", "[{'id': 1, 'name': 'Dra", "[{'id': 1, 'name': None}]"),
    *("{'name': 'Drama'}", "[{'name': 'Drama'}] junk", "[1, 2]", "[null]", "['Drama']"),
    "[{'id': 1}, {'name': null}, {'name': ''}, {'name': 'War', 'more': [1, {'a': 2}]}]",
]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    " ",
    "1e2",
    "NaN",
    "9,5",
    ".5",
    "90.",
    "\t90",
    "٩٠",
    "9" * 30,
]
EDGE_CASE_RATINGS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    0.4,
    3.3,
    5.1,
    10.0,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    253402300799,
    253402300800,
    1_700_000_000_000,
    946684799,
    946684800,
]


def movie(movie_id, **overrides):
    """Return a catalog row that passes cleaning unless the overrides make it invalid."""
    row = {
        "id": str(movie_id),
        "title": f"Film {movie_id}",
        "runtime": "90.0",
        "overview": "b cc",
        "genres": genre_text(["Drama"]),
        "release_date": "1999-03-07",
    }
    return row | overrides


def genre_text(names):
    return repr([{"id": genre_id, "name": name} for genre_id, name in enumerate(names)])


def format_csv(header, rows, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([header, *rows])
    return buffer.getvalue()


def format_catalog_csv(movies, line_end="\n"):
    rows = [[row.get(name) for name in MOVIE_COLUMNS] for row in movies]
    return format_csv(MOVIE_COLUMNS, rows, line_end)


def generate_edge_case_tables(seed=1):
    """Generate all input tables, skewed toward one user, one movie and one duplicate group."""
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    links = _generate_links(rng)
    ratings = _generate_ratings(rng, 3000)
    feed = _generate_ratings(rng, 400) + rng.sample(ratings, 60)
    return {
        "movies_metadata": catalog,
        "links": links,
        "ratings": ratings,
        "rating_feed": [
            (n, *row, START + timedelta(minutes=n)) for n, row in enumerate(feed)
        ],
        "csv_files": _generate_files(rng, catalog, links),
        "serving_requests": [_generate_request(rng, index) for index in range(150)],
        "word_vectors": _generate_word_vectors(rng),
    }


def _random_movie(rng, movie_id):
    words = rng.choices(
        WORDS + ["unknown", "short", "broken"], k=rng.choice([1, 3, 8, 150])
    )
    overview = "".join(
        rng.choice([w, w.upper()]) + rng.choice(" ,\n_7😀'\"") for w in words
    )
    valid_genres = [genre_text(rng.choices(GENRES, k=rng.randint(1, 4)))] * 4
    return movie(
        movie_id,
        title=rng.choice(
            ["", "Zoo", "zoo", "Éclair", "😀", "ｚ", f'Film, the "{movie_id}"']
        ),
        runtime=rng.choice(["30", "300", "92.5", "93.5", " 101.0 ", "+045"]),
        overview=rng.choice([overview] * 5 + ["  b cc  ", "b cc", "12 34", "\t"]),
        genres=rng.choice(
            valid_genres + [genre_text(["Drama"])] * 2 + [rng.choice(MALFORMED_GENRES)]
        ),
        release_date=rng.choice(
            [None, "", "2001-02-29", "2000-02-29", "1999-3-7", "1999-03-07 "]
        ),
        budget=rng.choice(["0", " 12.5", *INVALID_NUMBER_STRINGS]),
        vote_count=rng.choice([None, "3", "a\\", "line\r\nbreak"]),
    )


def _generate_catalog(rng):
    rows = [_random_movie(rng, movie_id) for movie_id in [*range(170), LARGEST]]
    rows += [_random_movie(rng, f"00{movie_id}") for movie_id in range(5, 20)]
    rows += [
        movie(bad_id) for bad_id in [" 21", "+22", "23.0", "-24", "tt25", LARGEST + 1]
    ]
    rows += [movie(1, id=text) for text in INVALID_NUMBER_STRINGS]
    runtimes = ["29.9", "300.1", "-90", *INVALID_NUMBER_STRINGS]
    rows += [movie(200 + index, runtime=text) for index, text in enumerate(runtimes)]
    rows += [
        movie(170, title=None),
        movie(171, overview=None),
        movie(172, overview="  "),
    ]
    rows += [movie(173, overview=""), movie(173), movie(174, overview=None), movie(174)]
    rows += [movie(175, tagline=str(index % 3)) for index in range(110)]
    rng.shuffle(rows)
    return rows


def _generate_links(rng):
    id_formats = ["{}", "{}", "{}", "{}.7", " +0{} "]
    rows = [
        (1000 + n, f"{n:07d}", rng.choice(id_formats).format(n)) for n in range(178)
    ]
    rows += [
        (SMALLEST, None, "3"),
        (LARGEST, "", "3"),
        (-1, "1", str(LARGEST)),
        (None, "2", "4"),
    ]
    rows += [
        (1010, None, "9"),
        (1011, None, "-24"),
        (1012, None, None),
        (1013, "0000013", "13"),
    ]
    rows += [(1178, None, text) for text in INVALID_NUMBER_STRINGS]
    return rows + [(1150, str(index % 2), "150") for index in range(100)]


def _generate_ratings(rng, count):
    users = [*range(-3, 60), LARGEST, SMALLEST, None]
    movies = [*range(1000, 1181), SMALLEST, LARGEST, -1, None]
    rows = [
        (
            HOT_USER if rng.random() < 1 / 3 else rng.choice(users),
            1003 if rng.random() < 1 / 3 else rng.choice(movies),
            (
                rng.choice(EDGE_CASE_RATINGS)
                if rng.random() < 0.1
                else rng.randint(1, 10) / 2
            ),
            (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.2
                else 10**9 + rng.randint(0, 20) * 10**7
            ),
        )
        for _ in range(count)
    ]
    for user_id in range(100, 112):
        rows += [
            (user_id, movie_id, 4.0, None)
            for movie_id in rng.sample(movies, 1 + user_id % 6)
        ]
    return rows + rows[:40] + [(None, None, None, None)] * 2


def _generate_files(rng, catalog, links):
    def generate_ratings_csv(line_end):
        rows = _generate_ratings(rng, 150) + [
            (text, " 1003.9 ", text, text) for text in INVALID_NUMBER_STRINGS
        ]
        rows += [(1, 1002), (1, 1004, 4, 5, "more"), (), ("  ",)]
        return format_csv(["userId", "movieId", "rating", "timestamp"], rows, line_end)

    corrections = [_random_movie(rng, movie_id) for movie_id in range(160, 190)]
    link_rows = [*links[:200], (1, 2), (" 1003.2", "x", 4, 5)]
    files = [
        (
            "movies_metadata.csv",
            format_catalog_csv(catalog[:200]) + "too,few\n\n" + "x," * 24 + "\n",
        ),
        ("movies_metadata.csv", format_catalog_csv(corrections, "\r\n")),
        (
            "movies_metadata.csv",
            format_catalog_csv([movie(165), movie(166, title=None)]).rstrip("\n"),
        ),
        ("links.csv", format_csv(["movieId", "", "tmdbId"], link_rows, "\r\n")),
        ("links.csv", format_csv(["movieId"], [(1,), (2,)])),
        ("ratings.csv", generate_ratings_csv("\n")),
        *[("ratings.csv", generate_ratings_csv("\r\n"))] * 2,
        ("ratings.csv", "userId,movieId,rating,timestamp"),
        ("Ratings.csv", generate_ratings_csv("\n")),
        *(
            (name, text)
            for name in ("ratings.csv", "movies_metadata.csv")
            for text in (None, "")
        ),
    ]
    return [
        (5 - index, name, START + timedelta(days=min(index, 1)), content)
        for index, (name, content) in enumerate(files)
    ]


def _generate_request(rng, index):
    genres = rng.choices([*GENRES, None, "", "Unheard of"], k=rng.choice([0, 1, 1, 3]))
    liked_ids = rng.choices(
        [*range(180), None, LARGEST], k=rng.choice([0, 0, 0, 2, 5, 90])
    )
    return (
        index - 3,
        START + timedelta(hours=index),
        rng.choice(["cold_start", "cold_start", "hybrid", "als_model", "Hybrid", None]),
        rng.choice([None, HOT_USER, HOT_USER, LARGEST, 9999, 102, rng.randint(0, 60)]),
        rng.choice([None, -1, 5, 12, 17, 20, 2**31 - 1]),
        rng.choice([genres, genres, None]),
        (
            list(range(180))
            if index % 50 == 0
            else rng.choice([liked_ids, liked_ids, None])
        ),
    )


def _generate_word_vectors(rng):
    rows = [(word, [rng.gauss(0, 1) for _ in range(384)]) for word in WORDS]
    return rows + [
        ("short", [1.0] * 383),
        ("broken", [math.nan] + [1.0] * 383),
        ("unknown", [None] + [1.0] * 383),
        ("", [1.0] * 384),
    ]
