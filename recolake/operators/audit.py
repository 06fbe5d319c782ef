"""Reconcile the input and output row counts of a cleaning job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, when

from recolake.functions.numbers import total
from recolake.operators.frames import expand_rows


def build_cleaning_audit(
    group_counts: DataFrame, rules: Sequence[str], post_dedup_rule: str
) -> DataFrame:
    """Count rows per outcome for a job that applies `rules`, deduplication and `post_dedup_rule`.

    `group_counts` holds input row counts in `copies`. Rejected rows are grouped by the failed rule
    in `rejection`. The rest are grouped by deduplication key, with `is_written` indicating whether
    the retained row passes `post_dedup_rule`.
    """
    is_valid = isnull("rejection")
    outcomes = {
        **{
            rule: total(when(col("rejection") == rule, col("copies"))) for rule in rules
        },
        "duplicate": total(when(is_valid, col("copies") - 1)),
        post_dedup_rule: count_if(is_valid & ~col("is_written")),
        "written": count_if(is_valid & col("is_written")),
    }
    outcome_counts = group_counts.agg(
        total("copies").alias("rows_before"),
        *(expr.alias(name) for name, expr in outcomes.items())
    )
    return expand_rows(
        outcome_counts,
        [
            {"outcome": name, "row_count": col(name), "rows_before": col("rows_before")}
            for name in outcomes
        ],
    )
