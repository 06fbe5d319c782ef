"""Serve cold-start recommendations for a stream of requests from new users."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recolake.plans.cold_start import ANSWER_SCHEMA, ColdStart
from recolake.sources.lake import Lake
from recolake.streaming.runs import for_each_batch, start

RESPONSES_TABLE = "live_cold_start_answers"


def start_cold_start_stream(
    requests_df: DataFrame, popular_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's responses exactly once by committing them with the batch ID."""
    table = lake[RESPONSES_TABLE]
    cold_start = ColdStart(popular_df)
    table.create_if_absent(ANSWER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.current().marks.get("last_batch", -1):
            table.add(table.draft(cold_start.answer(batch_df)), last_batch=batch_id)

    return start(
        for_each_batch(requests_df, process_batch), lake, "cold_start_answers", every
    )
