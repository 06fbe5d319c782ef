"""Small test corpora. All text is synthetic."""

import random

from recolake.operators.frames import create_small_dataframe

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ré ça ün".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two Words",
    "nul \x00 byte and \x1c\x1f separators\x0b\x0cthere",
    "İstanbul ΟΔΟΣ Straße é  no-break line\u0085next",
    "漢字かな交じり文 😀👍🏽 ١٢٣ ½",
    "it's they'll I'M 'quoted' 12345 !!!??",
]

# Extra columns whose names collide with the operators' intermediate columns.
CLASHING_COLUMNS = [
    "doc",
    "row",
    "key",
    "id",
    "kept",
    "dropped",
    "fingerprint",
    "toxic",
    "a.b",
]


def words(count, seed):
    """Generate random words, where short words repeat often and long ones rarely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def add_edge_case_rows(rows):
    """Return the rows plus edge-case texts, a duplicate row, an ID with two texts and a null ID."""
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 10**12))
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[1][0], generate_text(60, "twin")),
        (None, generate_text(60, "unnamed")),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (ID, text) rows and add `CLASHING_COLUMNS`."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
