"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Each command prints its report and exits with status 1 if a quality gate fails, so downstream stages can stop.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfmark.commands import add_commands
from shelfmark.named_queries import named_queries
from shelfmark.plans.dashboard.books import SORT_ORDERS
from shelfmark.plans.dashboard.panels import DashboardSettings, dashboard_panels
from shelfmark.plans.gold.gated import refresh_with_quality_gate, require_published
from shelfmark.plans.gold.incremental import refresh_gold
from shelfmark.plans.gold.job import register_star, run_gold
from shelfmark.plans.gold.lineage import trace_records
from shelfmark.plans.gold.warehouse import LakePaths, refresh_warehouse, run_end_to_end
from shelfmark.plans.ingestion.job import (
    RunRejected,
    ingest_records,
    ingest_runs,
    require_accepted,
)
from shelfmark.plans.learning.descriptions import DescriptionIndex
from shelfmark.plans.quality.expectations import REVIEW_SUITE, load_suite
from shelfmark.plans.quality.gate import QualityGate
from shelfmark.plans.quality.job import (
    QualityFailure,
    require_passed,
    run_bronze_audits,
    run_quality_checks,
)
from shelfmark.plans.silver.catalog import Catalog, genre_links
from shelfmark.plans.silver.job import run_silver
from shelfmark.plans.upkeep import compaction, merges
from shelfmark.session import build_session
from shelfmark.sources.bronze import read_bronze, stream_bronze
from shelfmark.sources.files import require_existing_path
from shelfmark.sources.tables import (
    read_record_tables,
    read_records,
    read_responses,
    stream_table,
)
from shelfmark.streaming.gold import start_gold
from shelfmark.streaming.ingest import start_ingest
from shelfmark.streaming.monitor import read_fetch_monitor, start_fetch_monitor
from shelfmark.streaming.ratings import read_book_ratings, start_book_ratings
from shelfmark.streaming.runner import POLLING_INTERVAL
from shelfmark.streaming.silver import start_silver

SHOWN_ROWS, PANEL_ROWS, SHOWN_WIDTH = 60, 1500, 60


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# CLI options are derived from each command's parameters; those without a default are required.
OPTIONS = {
    "name": {"help": "name of the query, as shown by the list command"},
    "statement": {"help": "the SQL to run"},
    "data": {"help": "folder that holds the input tables"},
    "bronze": {"help": "root of the Bronze layer"},
    "silver": {"help": "root of the Silver layer"},
    "gold": {"help": "root of the Gold layer"},
    "quarantine": {
        "help": "set invalid records aside here instead of rejecting their run"
    },
    "output": {"help": "folder to write to"},
    "state": {"help": "folder for the stream's checkpoint and working tables"},
    "refresh_id": {"help": "name of this refresh; repeat it to resume after a failure"},
    "dates": {
        "help": "landing days to process; all by default",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "through": {
        "help": "last complete landing day; yesterday by default",
        "type": date.fromisoformat,
    },
    "run_time": {
        "help": "the one scheduled run to ingest; all by default",
        "type": utc_time,
    },
    "now": {"help": "the time to check against or report on", "type": utc_time},
    "suite": {"help": "JSON file with the expectations on reviews", "type": Path},
    "gate": {
        "help": "JSON file with the checks and limits of the quality gate",
        "type": Path,
    },
    "years": {
        "help": "first and last publication year to show",
        "type": int,
        "nargs": 2,
    },
    "min_rating": {"help": "lowest average rating to show", "type": float},
    "term": {"help": "regular expression that titles must match"},
    "sort_by": {"help": "order of the matching books", "choices": list(SORT_ORDERS)},
    "index": {"help": "root of the stored text model and book vectors"},
    "text": {"help": "what to search for, in any words"},
    "keep_model": {
        "help": "embed the books with the stored model instead of learning one",
        "action": "store_true",
    },
    "once": {
        "help": "stop when caught up instead of running every ten minutes",
        "action": "store_true",
    },
}


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    now: datetime | None = None,
) -> None:
    """Run a named query; show its result or write it to a new Parquet folder."""
    _write_or_show(
        named_queries()[name](spark, data, **({"now": now} if now else {})), output
    )


def dashboard(
    spark: SparkSession,
    silver: str,
    years: Sequence[int] = DashboardSettings.years,
    min_rating: float = DashboardSettings.min_rating,
    term: str = DashboardSettings.term,
    sort_by: str = DashboardSettings.sort_by,
    now: datetime | None = None,
    output: str | None = None,
) -> None:
    """Compute all dashboard panels from Silver with the given filters."""
    settings = DashboardSettings(
        now or datetime.now(UTC), tuple(years), min_rating, term, sort_by
    )
    _write_or_show(
        dashboard_panels(
            Catalog.from_silver(spark, require_existing_path(spark, silver)), settings
        ),
        output,
        PANEL_ROWS,
    )


def index_descriptions(
    spark: SparkSession, silver: str, index: str, keep_model: bool = False
) -> None:
    """Compute and store embeddings for the book descriptions in Silver."""
    books_df = Catalog.from_silver(spark, require_existing_path(spark, silver)).current(
        "books"
    )
    description_index = DescriptionIndex(spark, index)
    if keep_model:
        description_index.add(books_df)
    else:
        description_index.learn(books_df)


def search(spark: SparkSession, index: str, text: str) -> None:
    """Find the books whose descriptions are most similar to the query text."""
    query_df = spark.sql("SELECT 0 AS search_id, :text AS term", {"text": text})
    _show(
        DescriptionIndex(spark, index)
        .search(query_df)
        .drop("search_id")
        .orderBy("rank")
    )


def sql(
    spark: SparkSession,
    statement: str,
    silver: str | None = None,
    gold: str | None = None,
) -> None:
    """Run SQL over the current Silver rows (silver_books, ...) and the Gold star schema (dim_book, ...)."""
    if silver:
        Catalog.from_silver(
            spark, require_existing_path(spark, silver)
        ).register_views()
    if gold:
        register_star(spark, require_existing_path(spark, gold))
    _show(spark.sql(statement))


def ingest(
    spark: SparkSession,
    data: str,
    bronze: str,
    run_time: datetime | None = None,
    quarantine: str | None = None,
) -> None:
    """Validate saved responses and land them in Bronze. Fails if a run is rejected."""
    responses_df = read_responses(spark, data)
    if quarantine:
        _show(
            ingest_records(responses_df, bronze, quarantine, run_time)
            .groupBy("entity", "destination")
            .count()
        )
    else:
        report_df = ingest_runs(responses_df, bronze, run_time)
        _show(report_df.orderBy("run_ts"))
        require_accepted(report_df)


def bronze_to_silver(
    spark: SparkSession, bronze: str, silver: str, dates: list[date] | None = None
) -> None:
    """Clean and deduplicate Bronze files into the four Silver tables."""
    _show(run_silver(spark, bronze, silver, dates).orderBy("ingestion_date", "entity"))


def silver_to_gold(
    spark: SparkSession,
    data: str,
    gold: str,
    silver: str | None = None,
    dates: list[date] | None = None,
) -> None:
    """Build the Gold star schema from the genre links and either Silver or the landed records."""
    catalog = Catalog.from_records(spark, data)
    if silver:
        catalog = Catalog.from_silver(
            spark,
            require_existing_path(spark, silver),
            genre_parents=catalog.current("genres"),
        )
    _show(run_gold(catalog, genre_links(spark, data), gold, dates))


def refresh(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    refresh_id: str,
    dates: list[date] | None = None,
) -> None:
    """Refresh Silver, Gold and the analytics table from Bronze."""
    files_df = read_bronze(spark, require_existing_path(spark, bronze), days=dates)
    _show(
        refresh_warehouse(files_df, LakePaths(bronze, silver, gold), refresh_id, dates)
    )


def gated_refresh(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    dates: list[date] | None = None,
    gate: Path | None = None,
) -> None:
    """Refresh Silver, then Gold and the analytics table for dates that pass the quality gate. Fails if any do not."""
    quality_gate = (
        QualityGate.from_settings(json.loads(gate.read_text()))
        if gate
        else QualityGate()
    )
    files_df = read_bronze(spark, require_existing_path(spark, bronze), days=dates)
    report_df = refresh_with_quality_gate(
        files_df, LakePaths(bronze, silver, gold), dates, quality_gate
    )
    _show(report_df.orderBy("ingestion_date"))
    require_published(report_df)


def update_gold(
    spark: SparkSession, data: str, gold: str, dates: list[date] | None = None
) -> None:
    """Incrementally load landed records into the Gold star schema. Defaults to dates not yet loaded."""
    log_df = refresh_gold(
        read_record_tables(spark, data), genre_links(spark, data), gold, dates
    )
    _show(log_df.orderBy("ingestion_date", "table_name", ascending=[False, True]))


def lineage(spark: SparkSession, bronze: str, output: str | None = None) -> None:
    """Report the last stage each Bronze record reaches and the source record of the Gold row for its id."""
    _write_or_show(
        trace_records(read_bronze(spark, require_existing_path(spark, bronze))), output
    )


def end_to_end(
    spark: SparkSession, data: str, bronze: str, silver: str, gold: str
) -> None:
    """Run the full pipeline on saved responses: validation, Bronze, Silver and Gold."""
    _show(run_end_to_end(read_responses(spark, data), LakePaths(bronze, silver, gold)))


def check_quality(
    spark: SparkSession,
    data: str,
    output: str,
    now: datetime | None = None,
    suite: Path | None = None,
) -> None:
    """Run all quality checks on the landed records. Fails if any check finds a violation."""
    expectations = load_suite(json.loads(suite.read_text())) if suite else REVIEW_SUITE
    report_df = run_quality_checks(
        read_record_tables(spark, data), output, now or datetime.now(UTC), expectations
    )
    _show(report_df)
    require_passed(report_df)


def audit_bronze(
    spark: SparkSession, bronze: str, output: str, dates: list[date] | None = None
) -> None:
    """Audit the envelopes, fetch times, ids and fields of Bronze files."""
    _show(run_bronze_audits(_read_all_bronze_files(spark, bronze, dates), output))


def merge_reviews(
    spark: SparkSession, data: str, output: str, through: date | None = None
) -> None:
    """Merge the reviews above the high watermark into the stored reviews table."""
    merges.merge_above_watermark(
        read_records(spark, data, "reviews"), output, "reviews", through or _yesterday()
    )
    print(merges.merged_table(spark, output, "reviews").last_note())


def upsert_books(
    spark: SparkSession, data: str, output: str, through: date | None = None
) -> None:
    """Upsert records from unprocessed ingestion dates into the stored books table."""
    log_df = merges.upsert_books(
        read_records(spark, data, "books"), output, through or _yesterday()
    )
    _show(log_df.orderBy("ingestion_date"))


def compact(
    spark: SparkSession, bronze: str, output: str, dates: list[date] | None = None
) -> None:
    """Write a compacted copy of the Bronze files with one record per line."""
    _show(
        compaction.compact_bronze(
            _read_all_bronze_files(spark, bronze, dates), output, dates
        )
    )


def stream_ingest(
    spark: SparkSession, data: str, bronze: str, state: str, once: bool = False
) -> None:
    """Ingest saved responses as they arrive."""
    start_ingest(
        stream_table(spark, data, "api_responses"),
        bronze,
        state,
        _trigger_interval(once),
    ).awaitTermination()


def stream_silver(
    spark: SparkSession, bronze: str, silver: str, state: str, once: bool = False
) -> None:
    """Update Silver as Bronze files arrive."""
    start_silver(
        stream_bronze(spark, bronze), silver, state, _trigger_interval(once), bronze
    ).awaitTermination()


def stream_gold(
    spark: SparkSession,
    data: str,
    bronze: str,
    silver: str,
    gold: str,
    state: str,
    once: bool = False,
) -> None:
    """Update Silver and the Gold star schema as Bronze files arrive. Genre links are read from the data folder."""
    files_df = stream_bronze(spark, bronze)
    links_df = genre_links(spark, data)
    start_gold(
        files_df, links_df, silver, gold, state, _trigger_interval(once), bronze
    ).awaitTermination()


def stream_ratings(
    spark: SparkSession, data: str, state: str, once: bool = False
) -> None:
    """Update each book's review count and average rating as reviews arrive."""
    start_book_ratings(
        stream_table(spark, data, "review_records"), state, _trigger_interval(once)
    ).awaitTermination()
    _show(read_book_ratings(spark, state))


def stream_monitor(
    spark: SparkSession, data: str, state: str, once: bool = False
) -> None:
    """Count incoming reviews in ten-minute windows by fetch time."""
    start_fetch_monitor(
        stream_table(spark, data, "review_records"), state, _trigger_interval(once)
    ).awaitTermination()
    _show(read_fetch_monitor(spark, state))


COMMANDS: Sequence[Callable[..., None]] = (
    query,
    dashboard,
    index_descriptions,
    search,
    sql,
    ingest,
    bronze_to_silver,
    silver_to_gold,
    refresh,
    gated_refresh,
    update_gold,
    lineage,
    end_to_end,
    check_quality,
    audit_bronze,
    merge_reviews,
    upsert_books,
    compact,
    stream_ingest,
    stream_silver,
    stream_gold,
    stream_ratings,
    stream_monitor,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    add_commands(subparsers, COMMANDS, OPTIONS)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in named_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0
    if command is query:
        if (query_fn := named_queries().get(options["name"])) is None:
            parser.error(f"no query is named {options['name']}")
        if "now" in options and "now" not in inspect.signature(query_fn).parameters:
            parser.error(f"{options['name']} does not depend on the present time")
    try:
        command(spark or build_session(), **options)
    except (RunRejected, QualityFailure, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _read_all_bronze_files(
    spark: SparkSession, bronze: str, dates: list[date] | None
) -> DataFrame:
    return read_bronze(
        spark, require_existing_path(spark, bronze), days=dates, with_empty_files=True
    )


def _show(df: DataFrame, max_rows: int = SHOWN_ROWS) -> None:
    df.show(max_rows, SHOWN_WIDTH)


def _write_or_show(
    df: DataFrame, output: str | None, max_rows: int = SHOWN_ROWS
) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df, max_rows)


def _trigger_interval(once: bool) -> str | None:
    return None if once else POLLING_INTERVAL


def _yesterday() -> date:
    """Return yesterday's UTC date. Today is incomplete, and rows arriving after its merge would count as late."""
    return datetime.now(UTC).date() - timedelta(days=1)
