"""Column names, table schemas and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Model features, in training order.
PCA_COLUMNS = tuple(f"v{i}" for i in range(1, 29))
MEASURE_COLUMNS = ("amount", *PCA_COLUMNS)
VELOCITY_FEATURES = (
    "time_since_prev_tx",
    "tx_count_1h",
    "tx_count_24h",
    "amount_sum_1h",
    "amount_sum_24h",
    "amount_vs_avg_7d",
)
FEATURES = (*MEASURE_COLUMNS, *VELOCITY_FEATURES)

# Requests also include the 7-day average amount, which is not a model feature.
VELOCITY_FIELDS = (*VELOCITY_FEATURES[:-1], "amount_avg_7d", VELOCITY_FEATURES[-1])

PAYMENT_COLUMNS = ("id", "ts", "card_id", "amount")
NON_FEATURE_COLUMNS = ("id", "ts", "card_id", "label")

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()


class DataError(ValueError):
    """Raised when input data is invalid for a job. The message describes the problem."""


def _schema(columns: dict[str, DataType], nullable: Iterable[str] = ()) -> StructType:
    nullable_columns = set(nullable)
    return StructType(
        [
            StructField(name, dtype, name in nullable_columns)
            for name, dtype in columns.items()
        ]
    )


CSV_LINES_SCHEMA = _schema({"file_name": _TEXT, "line_no": _LONG, "line": _TEXT})
PAYMENTS_SCHEMA = _schema(
    {
        "id": _LONG,
        "ts": _TIME,
        "card_id": _TEXT,
        **dict.fromkeys(MEASURE_COLUMNS, _DOUBLE),
        "label": _INT,
    },
    nullable=(*PCA_COLUMNS, "label"),
)
# Both CSV loaders record each payment's source file and line number.
LINEAGE_COLUMNS = ("file_name", "line_no")
LOADED_PAYMENTS_SCHEMA = StructType(
    [*(CSV_LINES_SCHEMA[name] for name in LINEAGE_COLUMNS), *PAYMENTS_SCHEMA]
)
FEATURE_TABLE_SCHEMA = _schema(
    {
        "id": _LONG,
        "ts": _TIME,
        "card_id": _TEXT,
        "label": _INT,
        **dict.fromkeys(FEATURES, _DOUBLE),
    },
    nullable=PCA_COLUMNS,
)
REQUESTS_SCHEMA = _schema(
    {"request_id": _LONG, "ts": _TIME, "endpoint": _TEXT, "payload": _TEXT},
    nullable=("payload",),
)
DECISIONS_SCHEMA = _schema(
    {
        "id": _LONG,
        "ts": _TIME,
        "card_id": _TEXT,
        "amount": _DOUBLE,
        "score": _DOUBLE,
        "threshold": _DOUBLE,
        "is_fraud": _FLAG,
        "model_version": _TEXT,
        "latency_ms": _DOUBLE,
    },
    nullable=("card_id", "amount", "model_version", "latency_ms"),
)
LABEL_REPORTS_SCHEMA = _schema(
    {"label_id": _LONG, "decision_id": _LONG, "reported_at": _TIME, "label": _INT},
    nullable=("label",),
)
POLICY_SCHEMA = _schema(
    {
        "best_threshold": _DOUBLE,
        "best_cost": _DOUBLE,
        **dict.fromkeys(("tn", "fp", "fn", "tp"), _LONG),
        "cost_fp": _DOUBLE,
        "cost_fn": _DOUBLE,
    }
)
MODEL_BUNDLES_SCHEMA = _schema(
    {"model_version": _TEXT, "feature_list": ArrayType(_TEXT), "policy_json": _TEXT}
)
MODEL_TREES_SCHEMA = _schema(
    {
        "model_version": _TEXT,
        "tree_no": _INT,
        "split_feature": ArrayType(_INT),
        "split_value": ArrayType(_DOUBLE),
        "missing_left": ArrayType(_FLAG),
        "left_child": ArrayType(_INT),
        "right_child": ArrayType(_INT),
        "leaf_value": ArrayType(_DOUBLE),
    }
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `DataError` if any of `columns` is missing from `df`. Matching is case-sensitive."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise DataError(f"{dataset_name} has no column {', '.join(missing_columns)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str
) -> DataFrame:
    """Select the columns of `schema` in order, raising `DataError` on a missing column or type mismatch."""
    require_columns(df, schema.names, dataset_name)
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise DataError(f"{dataset_name}: {'; '.join(type_mismatches)}")
    return df.select(*schema.names)


def enforce_not_null(df: DataFrame, schema: StructType, dataset_name: str) -> DataFrame:
    """Apply `conform_to_schema` and add lazy checks that fail the consuming action on a null in a required column."""
    required_columns = [field.name for field in schema if not field.nullable]
    null_checks = {
        name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
        for name in required_columns
    }
    return conform_to_schema(df, schema, dataset_name).withColumns(null_checks)
