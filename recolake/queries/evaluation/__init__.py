"""Evaluate the model and hybrid recommendations on each user's held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans.evaluation import (
    candidate_coverage,
    compare_blend_limits,
    compute_sampled_ranking_metrics,
)
from recolake.plans.predictors import MovieBias
from recolake.stages import gold
from recolake.stages.silver import silver_rating_split
from recolake.stages.workspace import Workspace
