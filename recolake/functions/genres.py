"""Parse and format the catalog's genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    lit,
    transform,
    when,
)

_GENRE_LISTS_SCHEMA = "array<array<struct<name: string>>>"
_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the genre text"


def genre_names(text: Column) -> Column:
    """Extract the non-empty names from a JSON array of objects. Single quotes are allowed.

    Any other input returns null. `from_json` alone would accept a bare object or an array with
    trailing garbage, so a sentinel is appended and must be parsed as the second element.
    """
    with_sentinel = concat(lit("["), text, lit(f',[{{"name":"{_END_SENTINEL}"}}]]'))
    parsed = from_json(with_sentinel, _GENRE_LISTS_SCHEMA, _JSON_OPTIONS)
    # Bind the value to a lambda variable so the JSON is parsed once rather than per reference.
    return transform(array(parsed), _extract_genre_names)[0]


def _extract_genre_names(lists: Column) -> Column:
    genres = get(lists, 0)
    sentinel = get(get(lists, 1), 0)
    is_valid = (sentinel["name"] == _END_SENTINEL) & forall(
        genres, lambda x: x.isNotNull()
    )
    return when(is_valid, F.filter(genres["name"], lambda name: name != ""))


def genre_text(names: Column | str) -> Column:
    """Join genre names with commas for display. A null array returns an empty string."""
    return concat_ws(", ", names)
