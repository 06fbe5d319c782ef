"""Train, apply and tune the collaborative filtering model and its baseline predictors."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans.als import FactorModel, predict_test_ratings
from recolake.plans.evaluation import compute_prediction_errors
from recolake.plans.predictors import compute_baseline_errors
from recolake.plans.split import sample_test_rows
from recolake.stages import gold
from recolake.stages.silver import silver_rating_split
from recolake.stages.workspace import Workspace


def gold_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user means, train and save the ALS model, and return the user and movie factors."""
    model = Workspace(spark, data_dir).rebuild(
        gold.gold_user_means, gold.gold_als_model
    )
    return model.drop("user_mean")


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with the saved model, excluding cold-start movies."""
    split, factors = Workspace(spark, data_dir).read_all(
        silver_rating_split, gold.gold_als_model
    )
    return predict_test_ratings(split, FactorModel(factors))


def als_sampled_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's errors on a reproducible 20% test sample as a quick check."""
    split, factors = Workspace(spark, data_dir).read_all(
        silver_rating_split, gold.gold_als_model
    )
    return compute_prediction_errors(sample_test_rows(split), FactorModel(factors))


def als_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 movies by the saved model's predicted rating."""
    workspace = Workspace(spark, data_dir)
    model = FactorModel(workspace.read(gold.gold_als_model))
    return model.top_movies(workspace.settings.blend.list_length)
