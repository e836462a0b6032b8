"""Parse and validate scoring requests, apply schema defaults, and build model input vectors."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, VariantType

from cardrisk.functions import clock
from cardrisk.functions.columns import let, struct_array
from cardrisk.functions.json_fields import parse_json_number, parse_json_object
from cardrisk.functions.numbers import all_finite, is_finite, is_true
from cardrisk.operators.frames import with_column_evaluated_once
from cardrisk.schemas import PCA_COLUMNS, VELOCITY_FIELDS

SCORE_ENDPOINT = "/score"
METRICS_ENDPOINT = "/metrics"
HEALTH_ENDPOINT = "/health"

NUMERIC_COLUMNS = ("amount", *VELOCITY_FIELDS, *PCA_COLUMNS)

# Maps each numeric column to its field name in the JSON payload.
FIELD_NAMES = {
    column: "amount_avg_7D" if column == "amount_avg_7d" else column
    for column in NUMERIC_COLUMNS
}


def filter_scoring_calls(calls: DataFrame) -> DataFrame:
    """Return the calls to the scoring endpoint."""
    return calls.filter(F.col("endpoint") == SCORE_ENDPOINT)


def parse_payloads(calls: DataFrame) -> DataFrame:
    """Parse `payload` and add `error`, `card_id`, the numeric columns and `absent_velocity`.

    `error` names the first part that fails validation: 'body', 'card_id', 'amount', 'velocity' or 'component'. The
    other columns are then null. Omitted optional numbers default to 0.0; explicit nulls in velocity fields are kept.
    `absent_velocity` flags which velocity fields were omitted. Also supports streaming DataFrames.
    """
    validated = let(
        _parse_body(F.col("payload")),
        lambda body: F.struct(
            _validation_error(body).alias("error"), body.alias("body")
        ),
    )
    error = F.col("_checked.error")
    body = F.col("_valid_body")
    velocity = body["velocity"]
    components = body["components"]
    return (
        with_column_evaluated_once(calls, "_checked", validated)
        .withColumn("_valid_body", F.when(error.isNull(), F.col("_checked.body")))
        .select(
            *calls.columns,
            error.alias("error"),
            body["card"].cast("string").alias("card_id"),
            body["amount"].alias("amount"),
            *(velocity[i].alias(column) for i, column in enumerate(VELOCITY_FIELDS)),
            *(components[i].alias(column) for i, column in enumerate(PCA_COLUMNS)),
            body["absent_velocity"].alias("absent_velocity"),
        )
    )


def _parse_body(payload: Column) -> Column:
    """Parse the payload into a struct, or null if it is not a JSON object. Invalid numbers become NaN.

    Most payloads contain plain numbers and are parsed directly as doubles. Only those with a null, a quoted number or a
    malformed value fall back to variant parsing, which is five times as expensive.
    """

    def convert_doubles(values: Sequence[Column], null_value: float | None) -> Column:
        zero = F.lit(0.0)
        return F.array(*(F.coalesce(value, zero) for value in values))

    def convert_variants(values: Sequence[Column], null_value: float | None) -> Column:
        def to_double(value: Column) -> Column:
            number = F.coalesce(parse_json_number(value), F.lit(math.nan))
            return (
                F.when(value.isNull(), 0.0)
                .when(F.is_variant_null(value), null_value)
                .otherwise(number)
            )

        return F.transform(F.array(*values), to_double)

    fast_path = F.when(
        ~payload.contains("null"), _parse_fields(payload, DoubleType(), convert_doubles)
    )
    return F.coalesce(
        fast_path, _parse_fields(payload, VariantType(), convert_variants)
    )


def _parse_fields(
    payload: Column,
    data_type: DataType,
    to_doubles: Callable[[list[Column], float | None], Column],
) -> Column:
    """Parse the payload into a struct of `card`, `amount` and the arrays `velocity`, `components`, `absent_velocity`.

    Numeric fields are parsed as `data_type`. `to_doubles` converts them, given the value to use for a JSON null.
    """

    def build_struct(body: Column) -> Column:
        amount = body["amount"]
        velocity = [body[FIELD_NAMES[column]] for column in VELOCITY_FIELDS]
        fields = F.struct(
            body["card_id"].alias("card"),
            F.when(amount.isNotNull(), to_doubles([amount], math.nan)[0]).alias(
                "amount"
            ),
            to_doubles(velocity, None).alias("velocity"),
            to_doubles([body[name] for name in PCA_COLUMNS], math.nan).alias(
                "components"
            ),
            F.array(*(value.isNull() for value in velocity)).alias("absent_velocity"),
        )
        return F.when(body.isNotNull(), fields)

    return let(
        parse_json_object(
            payload,
            {
                "card_id": VariantType(),
                **dict.fromkeys(FIELD_NAMES.values(), data_type),
            },
        ),
        build_struct,
    )


def _validation_error(body: Column) -> Column:
    return (
        F.when(body.isNull(), "body")
        .when(~F.schema_of_variant(body["card"]).isin("STRING", "VOID"), "card_id")
        .when(~is_true(is_finite(body["amount"]) & (body["amount"] >= 0)), "amount")
        .when(~all_finite(body["velocity"]), "velocity")
        .when(~all_finite(body["components"]), "component")
    )


def parse_unique_requests(calls: DataFrame) -> DataFrame:
    """Deduplicate and parse scoring requests. Redeliveries are exact duplicates and collapse before the shuffle."""
    return parse_payloads(
        filter_scoring_calls(calls).select("request_id", "ts", "payload").distinct()
    )


def get_valid_requests(
    calls: DataFrame, columns: Sequence[str] = ("card_id", *NUMERIC_COLUMNS)
) -> DataFrame:
    """Return deduplicated valid scoring requests as `request_id`, `ts` and `columns`. Payloads are not shuffled."""
    valid_df = parse_payloads(filter_scoring_calls(calls)).filter(F.isnull("error"))
    return valid_df.select("request_id", "ts", *columns).distinct()


def with_outcome(calls: DataFrame) -> DataFrame:
    """Return each delivery's `request_id`, `ts`, `endpoint` and whether the service `accepted` it."""
    endpoint = F.col("endpoint")
    is_monitoring_call = endpoint.isin(METRICS_ENDPOINT, HEALTH_ENDPOINT)
    is_accepted = F.when(endpoint == SCORE_ENDPOINT, F.isnull("error")).otherwise(
        is_monitoring_call
    )
    return parse_payloads(calls).select(
        "request_id", "ts", "endpoint", is_accepted.alias("accepted")
    )


def filter_counted_deliveries(calls: DataFrame) -> DataFrame:
    """Return the deliveries included in the service's request counter: valid scoring requests and metric scrapes."""
    return (
        with_outcome(calls)
        .filter(F.col("accepted") & (F.col("endpoint") != HEALTH_ENDPOINT))
        .drop("accepted")
    )


def count_hourly_outcomes(calls: DataFrame) -> DataFrame:
    """Count deliveries, distinct requests and rejected requests per hour and endpoint."""
    request_count = F.count("*")
    rejected_count = F.count_if(~F.col("accepted"))
    return (
        with_outcome(calls)
        .groupBy(
            clock.hour_start("ts").alias("hour_start"),
            "endpoint",
            "request_id",
            "accepted",
        )
        .agg(F.count("*").alias("deliveries"))
        .groupBy("hour_start", "endpoint")
        .agg(
            F.sum("deliveries").alias("n_deliveries"),
            request_count.alias("n_requests"),
            rejected_count.alias("n_rejected"),
            (rejected_count / request_count).alias("rejected_share"),
        )
    )


def build_request_vector(
    features: Sequence[str], column_overrides: Mapping[str, str] | None = None
) -> Column:
    """Build a model's input vector from parsed requests. Features outside the request schema default to 0.0.

    `column_overrides` maps any of the `NUMERIC_COLUMNS` to an alternative source column.
    """
    source_columns = {
        name: (column_overrides or {}).get(column, column)
        for column, name in FIELD_NAMES.items()
    }
    return F.array(*(source_columns.get(name, F.lit(0.0)) for name in features)).cast(
        "array<double>"
    )


def build_model_input_vectors(
    requests: DataFrame, features_by_version: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build one input vector per parsed request and model version, with its number of missing values."""
    vectors = {
        version: {"features": build_request_vector(features)}
        for version, features in features_by_version.items()
    }
    vectors_df = requests.select(
        "request_id", F.inline(struct_array("model_version", vectors))
    )
    return vectors_df.withColumn(
        "n_missing", F.size("features") - F.size(F.array_compact("features"))
    )
