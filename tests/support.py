"""Test data builders and plain-Python reference implementations shared by the tests."""

import datetime
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cardrisk.models.trees import Tree
from cardrisk.schemas import PCA_COLUMNS

START_TIME = datetime.datetime(2024, 1, 1)


def timestamp_at(seconds: float) -> datetime.datetime:
    return START_TIME + datetime.timedelta(seconds=seconds)


def make_payment(
    id: int,
    seconds: float,
    card_id: str = "A",
    amount: float = 1.0,
    label: int | None = 0,
) -> dict:
    components = dict.fromkeys(PCA_COLUMNS, 0.0)
    return {
        "id": id,
        "ts": timestamp_at(seconds),
        "card_id": card_id,
        "amount": float(amount),
        "label": label,
    } | components


def make_decision(id: int, seconds: float, **overrides) -> dict:
    defaults = {
        "score": 0.1,
        "threshold": 0.5,
        "is_fraud": False,
        "model_version": "v1",
    }
    return {"id": id, "ts": timestamp_at(seconds)} | defaults | overrides


def make_request(
    id: int, seconds: float, payload: str | None, endpoint: str = "/score"
) -> dict:
    return {
        "request_id": id,
        "ts": timestamp_at(seconds),
        "endpoint": endpoint,
        "payload": payload,
    }


def report(label_id: int, decision_id: int, seconds: float, label: int | None) -> dict:
    return {
        "label_id": label_id,
        "decision_id": decision_id,
        "reported_at": timestamp_at(seconds),
        "label": label,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the schema's types, making every field nullable so tests can violate constraints."""
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(nullable_schema))


def make_df(spark, rows: list[dict], schema: StructType) -> DataFrame:
    table = make_arrow_table(rows, schema)
    return spark.createDataFrame(
        table, StructType([StructField(field.name, field.dataType) for field in schema])
    )


def write_rows(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def trace_decision_path(tree: Tree, feature_values: list) -> list[int]:
    """Return the node indices on a row's path from root to leaf. The leaf is encoded as a negative index."""
    path = [0]
    while (node := path[-1]) >= 0:
        value = feature_values[tree.split_feature[node]]
        goes_left = (
            tree.missing_left[node]
            if value is None or math.isnan(value)
            else value <= tree.split_value[node]
        )
        path.append(tree.left_child[node] if goes_left else tree.right_child[node])
    return path


def find_leaf_index(tree: Tree, feature_values: list) -> int:
    return -trace_decision_path(tree, feature_values)[-1] - 1


def pairwise_auc(rows: list[dict], score_column: str = "score") -> float:
    fraud_scores = np.array([row[score_column] for row in rows if row["label"] == 1])[
        :, None
    ]
    legit_scores = np.array([row[score_column] for row in rows if row["label"] != 1])
    return float(
        np.mean(fraud_scores > legit_scores) + np.mean(fraud_scores == legit_scores) / 2
    )


def find_min_cost_threshold(rows: list[dict]) -> float:
    def total_cost(threshold: float) -> int:
        return sum(
            (
                200 * (r["score"] < threshold)
                if r["label"] == 1
                else 5 * (r["score"] >= threshold)
            )
            for r in rows
        )

    return min((step * 0.01 + 0.01 for step in range(99)), key=total_cost)
