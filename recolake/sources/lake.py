"""Data lake layout: all stored tables, organized by layer under a single root."""

from pyspark.sql import SparkSession

from recolake.sources.files import Location
from recolake.sources.landing import Landing
from recolake.sources.scratch import get_scratch_folder
from recolake.sources.tables import Table

# Primary keys of the tables that support upserts.
TABLE_KEYS = {
    "bronze_ratings": ("user_id", "movie_id"),
    "live_movie_popularity": ("movie_id",),
    "live_user_profiles": ("user_id",),
}
BUCKETED_TABLES = ("bronze_ratings",)

# Raw records that arrived after the inputs were exported. Every bronze build includes them.
LATE_MOVIES_TABLE = "landing_later_movies"
LATE_LINKS_TABLE = "landing_later_links"
LATE_RATINGS_TABLE = "landing_later_ratings"


class Lake:
    """A collection of tables named `<layer>_<name>` and stored in `<root>/<layer>/<name>`.

    If no root is given, the lake uses a new scratch folder that lasts until the process exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location.of(spark, root)
            if root
            else get_scratch_folder(spark).fresh("lake")
        )

    def __getitem__(self, name: str) -> Table:
        return Table(
            self.root / name.replace("_", "/", 1),
            TABLE_KEYS.get(name, ()),
            name in BUCKETED_TABLES,
        )

    @property
    def landing(self) -> Landing:
        return Landing(self.root / "landing/files")

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, kept under the root so it moves with the sink tables."""
        return f"{self.root.uri}/_streams/{stream_name}"

    def branch(self, *names: str, root: str | None = None) -> "Lake":
        """Return a lake with shallow clones of the named tables and all late-arrival tables.

        Changes to the branch do not affect this lake.
        """
        branch = Lake(self.spark, root)
        late_tables = [
            name
            for name in (LATE_MOVIES_TABLE, LATE_LINKS_TABLE, LATE_RATINGS_TABLE)
            if self[name].latest()
        ]
        for name in [*names, *late_tables]:
            if branch[name].latest() is None:
                branch[name].create_from(self[name])
        return branch
