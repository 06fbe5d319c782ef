"""Build, refresh and export the whole lake, and read its stage metrics."""

from pyspark.sql import DataFrame, SparkSession

from recolake.sources.lake import Lake
from recolake.stages import whole_lake
from recolake.stages.whole_lake import EVALUATION_STAGES, PRODUCT_STAGES
from recolake.stages.workspace import LAKE_SETTING, Stage, Workspace, topological_sort


def build_whole_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from raw tables through evaluation and return one row per data product.

    If `spark.recolake.lake` is set, completed stages in that lake are reused, so an interrupted
    run resumes. Otherwise, everything is built in a new scratch lake.
    """
    lake = Lake(spark, spark.conf.get(LAKE_SETTING, None))
    return whole_lake.build_lake(Workspace(spark, data_dir, lake))


def refresh_whole_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply movie, link and rating updates to a lake branch; return its hybrid recommendations."""
    return whole_lake.refresh_lake(_create_built_branch(spark, data_dir, "refresh"))


def lake_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the evaluation stages and return counts, metrics and grades for each data product."""
    workspace = Workspace(spark, data_dir)
    workspace.build(PRODUCT_STAGES, redo=EVALUATION_STAGES)
    return whole_lake.read_stage_metrics(
        workspace.lake, [stage.name for stage in PRODUCT_STAGES]
    )


def _create_built_branch(
    spark: SparkSession, data_dir: str, branch_name: str
) -> Workspace:
    stages = [
        node for node in topological_sort(PRODUCT_STAGES) if isinstance(node, Stage)
    ]
    return Workspace(
        spark, data_dir, Workspace(spark, data_dir).side_lake(branch_name, *stages)
    )
