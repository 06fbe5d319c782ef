"""Compare, scale and discount recommendation scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit, log2, try_divide, when

# Scores are compared at this many decimals, so that summation order cannot reorder ties.
SCORE_DECIMALS = 9

# Z-scores are clipped to +/-Z_LIMIT. With a stddev below MIN_DEVIATION, scores are treated as equal.
Z_LIMIT = 5.0
MIN_DEVIATION = 1e-9


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, SCORE_DECIMALS)


def scaled(score: Column, mean: Column, stddev: Column) -> Column:
    """Normalize a score to between 0 and 1 by taking the sigmoid of its clipped z-score."""
    z = when(stddev >= MIN_DEVIATION, try_divide(score - mean, stddev)).otherwise(0.0)
    return 1 / (1 + exp(-least(greatest(z, lit(-Z_LIMIT)), lit(Z_LIMIT))))


def rank_discount(rank: Column) -> Column:
    """Return the logarithmic DCG discount for a 1-based rank."""
    return 1 / log2(rank + 1)
