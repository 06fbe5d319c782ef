"""Settings that affect results. A stored stage is rebuilt when a setting it uses changes."""

import json
from dataclasses import dataclass, is_dataclass, replace

from pyspark.sql import SparkSession

from recolake.errors import InvalidSettingsError

SETTINGS_CONFIG_KEY = "spark.recolake.settings"


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the per-user chronological train/test split."""

    train_share: float = 0.8
    # Computing the mean over all ratings causes slight test data leakage into training.
    mean_of_training_only: bool = False


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for the ALS collaborative filtering model."""

    rank: int = 50
    iterations: int = 15
    regularisation: float = 0.1
    seed: int = 42
    # Number of tasks that initialize the factors; allow about one per million users. Like the
    # seed, it determines the initial factors, so it is never derived from the data or cluster.
    blocks: int = 8


@dataclass(frozen=True)
class BlendSettings:
    """Settings for blending collaborative and content candidates into one list per user."""

    list_length: int = 20
    collab_limit: int = 2000
    collab_weight: float = 0.75
    seed_limit: int = 20
    synopsis_weight: float = 0.7
    genre_weight: float = 0.3

    @property
    def collab_depth(self) -> int:
        """Number of movies to rank, over-fetched so enough remain after filtering seen movies."""
        return 2 * self.collab_limit


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for building a lake."""

    split: SplitSettings = SplitSettings()
    als: AlsSettings = AlsSettings()
    blend: BlendSettings = BlendSettings()
    # The length of each movie's neighbour lists.
    neighbours: int = 1000
    # Target recall of the stored synopsis neighbour lists, for catalogs too large for all-pairs
    # comparison. If unset, the search is exact.
    synopsis_recall: float | None = None
    # Directory of a pretrained sentence embedding model to use instead of the word vectors.
    sentence_model: str | None = None
    # Count a held-out movie as a hit only if it is in the user's recommendation list.
    hits_need_score: bool = False

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Load defaults with JSON overrides from `spark.recolake.settings`, e.g. {"als": {"rank": 20}}."""
        try:
            return _apply_overrides(
                cls(), json.loads(spark.conf.get(SETTINGS_CONFIG_KEY, "{}"))
            )
        except (AttributeError, json.JSONDecodeError) as exc:
            raise InvalidSettingsError(
                f"{SETTINGS_CONFIG_KEY} cannot be used: {exc}"
            ) from exc


def _apply_overrides(settings, overrides: dict):
    values = {}
    for name, override in overrides.items():
        current = getattr(settings, name)
        values[name] = (
            _apply_overrides(current, override) if is_dataclass(current) else override
        )
    return replace(settings, **values)
