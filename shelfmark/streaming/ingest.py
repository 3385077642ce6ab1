"""Streaming ingestion with run-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.times import compact_text, utc_date
from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.operators.joins import filter_by_keys
from shelfmark.plans.ingestion.job import land_valid_runs
from shelfmark.plans.ingestion.record_specs import RECORD_SPECS, RecordSpecs
from shelfmark.plans.ingestion.responses import extract_page_records
from shelfmark.plans.ingestion.validation import validate_records
from shelfmark.sources.tables import repartition_for_parsing
from shelfmark.streaming.journal import write_journal_batch
from shelfmark.streaming.runner import POLLING_INTERVAL, start_micro_batches


def start_ingest(
    responses: DataFrame,
    bronze_root: str,
    state_root: str,
    interval: str | None = POLLING_INTERVAL,
    specs: RecordSpecs = RECORD_SPECS,
) -> StreamingQuery:
    """Stream responses into Bronze, keeping exactly the runs that are currently complete and error-free.

    A run's responses may span many batches. Each response is parsed and validated once, then stored
    in a journal. Whenever a run receives a new response, its status is re-evaluated from the journal and
    its envelopes are replaced. A late page can therefore complete a run, and a late error retracts it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_date = utc_date("run_ts").alias("ingestion_date")
        validated_df = validate_records(
            extract_page_records(repartition_for_parsing(batch_df, "response_id")),
            specs,
        )
        validated_df = validated_df.select(
            "*", run_date, compact_text("run_ts").alias("run")
        )
        journal_df = write_journal_batch(
            validated_df,
            f"{state_root}/checked",
            batch_id,
            get_ingestion_dates(batch_df.select(run_date)),
        )
        land_valid_runs(
            filter_by_keys(
                journal_df, journal_df.filter(F.col("batch") == batch_id), "run"
            ),
            bronze_root,
        )

    return start_micro_batches(responses, process_batch, state_root, interval)
