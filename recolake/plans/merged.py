"""The exploration table: raw ratings joined to their links and catalog rows, without cleaning.

Duplicate links and catalog rows cause join fan-out, and every row carries a long overview. Reports
therefore never build the table: they pre-aggregate the ratings and multiply the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, month, year

from recolake.functions.arrays import array_or_empty
from recolake.functions.dates import utc_date, year_of_iso_date
from recolake.functions.genres import genre_names
from recolake.functions.numbers import decimal_number, whole_number
from recolake.operators.joins import join_lookup, join_many_to_many
from recolake.operators.sizing import spread, materialize_if_large
from recolake.sources.scratch import materialize

MERGED_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "float",
    "rated_at": "bigint",
    "imdb_id": "string",
    "tmdb_id": "bigint",
    "catalog_id": "bigint",
    "title": "string",
    "genres": "string",
    "release_date": "string",
    "runtime": "double",
    "budget": "double",
    "revenue": "double",
    "overview": "string",
    "genre_list": "array<string>",
    "rating_year": "int",
    "rating_month": "int",
    "release_year": "int",
}


class MergedTables:
    """The three raw tables with derived columns, ready to be joined or aggregated.

    Ratings join to links on `movie_id`, and links join to the catalog on `tmdb_id`.
    """

    def __init__(self, ratings: DataFrame, links: DataFrame, catalog: DataFrame):
        rating_date = utc_date(col("rated_at"))
        self.ratings = ratings.select(
            "*",
            year(rating_date).alias("rating_year"),
            month(rating_date).alias("rating_month"),
        )
        self.links = links.withColumn("tmdb_id", whole_number(col("tmdb_id")))
        catalog_id = whole_number(col("id"))
        self.catalog = catalog.where(catalog_id.isNotNull()).select(
            catalog_id.alias("tmdb_id"),
            catalog_id.alias("catalog_id"),
            *("title", "genres", "release_date", "overview"),
            *(
                decimal_number(col(name)).alias(name)
                for name in ("runtime", "budget", "revenue")
            ),
            genre_names(col("genres")).alias("genre_list"),
            year_of_iso_date(col("release_date")).alias("release_year"),
        )

    def rows(self) -> DataFrame:
        """Build the table, joining links to the catalog first to shuffle ratings at most once."""
        details = materialize(
            join_many_to_many(self.links, self.catalog, "tmdb_id", "left")
        )
        merged = join_many_to_many(
            spread(self.ratings, *self.ratings.columns), details, "movie_id", "left"
        )
        return merged.withColumn("genre_list", array_or_empty("genre_list")).select(
            *MERGED_TYPES
        )

    def with_copies(self, counts: DataFrame) -> DataFrame:
        """Add `copies`, the join fan-out: the number of merged rows per rating of a `movie_id`."""
        catalog_counts = self.catalog.groupBy("tmdb_id").agg(count("*").alias("copies"))
        links = self.links.select("movie_id", "tmdb_id")
        per_link = join_lookup(
            links, materialize_if_large(catalog_counts), "tmdb_id", "left"
        )
        fan_out = coalesce("copies", lit(1))
        per_movie = materialize_if_large(
            per_link.groupBy("movie_id").agg(F.sum(fan_out).alias("copies"))
        )
        joined = join_lookup(
            materialize_if_large(counts), per_movie, "movie_id", "left"
        )
        return joined.withColumn("copies", fan_out)

    def by_catalog_value(self, counts: DataFrame, values: DataFrame) -> DataFrame:
        """Aggregate rating counts by a catalog attribute, such as the title.

        `counts` has `movie_id`, optional grouping columns, and the count `n`. `values` has a
        `tmdb_id` and an attribute value for each occurrence in the catalog. The result sums `n` by
        the grouping columns and the attribute.
        """
        group_columns = [
            name for name in counts.columns if name not in ("movie_id", "n")
        ]
        tmdb_counts = _compute_join_counts(
            counts, self.links.select("movie_id", "tmdb_id"), "movie_id", group_columns
        )
        return _compute_join_counts(tmdb_counts, values, "tmdb_id", group_columns)

    def with_titles(self, movies: DataFrame) -> DataFrame:
        """Join a small materialized DataFrame to each movie's distinct titles, including null."""
        links = self.links.select("movie_id", "tmdb_id")
        matched_links = links.join(
            broadcast(movies), "movie_id", "left_semi"
        ).distinct()
        titles = self.catalog.select("tmdb_id", "title").distinct()
        movie_titles = join_many_to_many(
            matched_links, materialize_if_large(titles), "tmdb_id", "left"
        )
        return movies.join(
            movie_titles.select("movie_id", "title").distinct(), "movie_id", "left"
        )


def _compute_join_counts(
    counts: DataFrame, right: DataFrame, join_key: str, group_columns: list[str]
) -> DataFrame:
    """Sum `n` over a join with `right`, grouped by `group_columns` and its non-key columns.

    Duplicate rows in `right` are counted before the join to limit fan-out.
    """
    right_counts = right.groupBy(*right.columns).agg(count("*").alias("repeats"))
    joined = join_many_to_many(
        materialize_if_large(counts), materialize_if_large(right_counts), join_key
    )
    return joined.groupBy(*group_columns, *right.drop(join_key).columns).agg(
        F.sum(col("n") * col("repeats")).alias("n")
    )
