"""Validate fetched records and derive per-run results and health metrics.

*Validated records* are the output of :func:`validate_records`: all rows from
:func:`~shelfmark.plans.ingestion.responses.extract_page_records`, valid or not, with a ``violations`` array.
"""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.functions.times import utc_date, whole_seconds_between
from shelfmark.plans.ingestion.record_specs import RECORD_SPECS, FieldSpec, RecordSpecs
from shelfmark.plans.ingestion.responses import SEARCH_ENDPOINT, SINGLE_BOOK_ENDPOINT
from shelfmark.schemas import ENTITIES


def validate_records(
    records: DataFrame, specs: RecordSpecs = RECORD_SPECS
) -> DataFrame:
    """Add a sorted ``violations`` array of ``field:kind`` labels to each record.

    The kinds are ``missing``, ``type``, ``rule`` and ``rule_error``. If a record is not a JSON object,
    all its fields are treated as missing. Each record is parsed once, regardless of entity.
    """
    field_names = dict.fromkeys(
        spec.name for fields in specs.values() for spec in fields
    )
    entity = F.col("entity")
    violations = F.coalesce(
        *(
            F.when(entity == name, _build_violations_expr(tuple(fields)))
            for name, fields in specs.items()
        )
    )
    is_invalid = F.col("record_idx").isNotNull() & (F.col("violations") != "")
    return (
        records.withColumn("_fields", J.members("record", field_names))
        .withColumn("violations", violations)
        .withColumn(
            "violations",
            F.when(is_invalid, F.sort_array(F.split("violations", ","))).otherwise(
                F.array()
            ),
        )
        .drop("_fields")
    )


def list_violations(validated: DataFrame) -> DataFrame:
    """Return one row per violation, with the offending ``value`` as JSON text."""
    # A plain explode would let Spark push down a filter that duplicates every validation expression.
    violations = validated.withColumn(
        "violation", F.explode_outer("violations")
    ).filter("violation IS NOT NULL")
    field = F.substring_index("violation", ":", 1)
    return violations.select(
        "response_id",
        "record_idx",
        "entity",
        field.alias("field"),
        F.substring_index("violation", ":", -1).alias("kind"),
        J.get_member_by_name("record", field).alias("value"),
    ).withColumn("value", J.as_json(F.col("value")))


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Return the violation count, distinct value count and most frequent value per entity, field and kind."""
    group_keys = ["entity", "field", "kind"]
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), "value"))
    return (
        violations.groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("violations"),
            F.count("*").alias("distinct_values"),
            most_frequent["value"].alias("commonest_value"),
            F.max("count").alias("commonest_count"),
        )
    )


def summarize_runs(
    validated: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return record counts, error counts and validation status per run and entity.

    Every expected entity gets a row. An entity with no records counts as one error, so unknown
    endpoints are always invalid.
    """
    endpoint_counts = validated.groupBy(
        "run_ts", F.col("entity").alias("endpoint")
    ).agg(
        F.count("record_idx").alias("record_count"),
        F.count_if(F.size("violations") > 0).alias("invalid_records"),
        F.sum(F.size("violations")).alias("error_count"),
    )
    matches_endpoint = F.col("entity") == F.col("endpoint")
    count_cols = ("record_count", "invalid_records", "error_count")
    return (
        endpoint_counts.withColumn(
            "entity",
            F.explode(F.array_union(F.lit(list(entities)), F.array("endpoint"))),
        )
        .filter(~F.col("entity").isin(SINGLE_BOOK_ENDPOINT, SEARCH_ENDPOINT))
        .groupBy("run_ts", "entity")
        .agg(
            *(
                F.sum(F.when(matches_endpoint, F.col(name)).otherwise(0)).alias(name)
                for name in count_cols
            )
        )
        .withColumn("error_count", F.expr("if(record_count = 0, 1, error_count)"))
        .withColumn("valid", F.expr("error_count = 0"))
    )


def evaluate_runs(summary: DataFrame) -> DataFrame:
    """Return one row per run with its record counts, failed entities and three data quality flags."""

    def get_entity_value(entity: str, value: Column) -> Column:
        return F.max(F.when(F.col("entity") == entity, value))

    failed_entity = F.when(~F.col("valid"), F.col("entity"))
    has_records = F.bool_and(F.col("record_count") > 0)
    return (
        summary.filter(F.col("entity").isin(*ENTITIES))
        .groupBy("run_ts")
        .agg(
            *(
                get_entity_value(entity, F.col("record_count")).alias(entity)
                for entity in ENTITIES
            ),
            F.sum("error_count").alias("error_count"),
            F.concat_ws(
                ", ", *(get_entity_value(entity, failed_entity) for entity in ENTITIES)
            ).alias("failed_entities"),
            F.bool_and("valid").alias("schema_validation"),
            has_records.alias("record_count_check"),
            has_records.alias("no_empty_datasets"),
        )
    )


def daily_health(validated: DataFrame) -> DataFrame:
    """Return failed requests, error rate, quality score, score change and fetch delay per entity and day."""
    daily_metrics = (
        validated.filter(F.col("entity").isin(*ENTITIES))
        .withColumn("opens_response", F.expr("coalesce(record_idx, 0) = 0"))
        .groupBy(utc_date("run_ts").alias("run_date"), "entity")
        .agg(
            F.count_if("opens_response").alias("responses"),
            F.expr("count_if(opens_response AND NOT http_status <=> 200)").alias(
                "failed_responses"
            ),
            F.count("record_idx").alias("records"),
            F.count_if(F.size("violations") > 0).alias("invalid_records"),
            F.max(whole_seconds_between("run_ts", "fetched_at")).alias(
                "max_delay_seconds"
            ),
        )
    )
    score = F.expr("try_divide(records - invalid_records, records)")
    return daily_metrics.select(
        "run_date",
        "entity",
        "responses",
        "failed_responses",
        "records",
        "invalid_records",
        F.try_divide("invalid_records", "records").alias("error_rate"),
        score.alias("quality_score"),
        (
            score - F.lag(score).over(Window.partitionBy("entity").orderBy("run_date"))
        ).alias("score_change"),
        "max_delay_seconds",
    )


@cache
def _build_violations_expr(specs: tuple[FieldSpec, ...]) -> Column:
    """Build the expression for a record's comma-separated violations. Cached for reuse across micro-batches."""
    return F.concat_ws(
        ",", *(violation for spec in specs for violation in _field_violations(spec))
    )


def _field_violations(spec: FieldSpec) -> Iterator[Column]:
    """Yield one expression per check on a field: its ``field:kind`` label on failure, otherwise null."""
    value = F.col("_fields")[spec.name]
    if spec.required:
        yield F.when(value.isNull(), f"{spec.name}:missing")
    if spec.types:
        yield F.when(~J.has_type(value, *spec.types), f"{spec.name}:type")
    if spec.rule:
        passes_rule = spec.rule(value)
        null_if_valid = F.when(value.isNull() | passes_rule, None)
        yield null_if_valid.when(~passes_rule, f"{spec.name}:rule").otherwise(
            f"{spec.name}:rule_error"
        )
