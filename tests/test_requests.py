import json
import math
import random
import re

import pytest

from cardrisk.jobs import scoring
from cardrisk.operators.requests import (
    FIELD_NAMES,
    NUMERIC_COLUMNS,
    parse_unique_requests,
)
from cardrisk.schemas import PCA_COLUMNS, REQUESTS_SCHEMA, VELOCITY_FIELDS, DataError
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.tables import read_table
from tests.awkward import PAYLOADS
from tests.support import (
    assert_same_rows,
    make_request,
    make_df,
    get_query_plan,
    collect_rows,
    write_rows,
)


def parse_number(value) -> float:
    """Parse a numeric field, returning NaN if it is invalid or not finite."""
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        value = float(value)
    return value if isinstance(value, float) and math.isfinite(value) else math.nan


def reference_validate(payload: str | None) -> dict:
    null_row = dict.fromkeys(("error", "card_id", *NUMERIC_COLUMNS))
    try:
        body = json.loads(payload, parse_int=float, parse_constant=int)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return null_row | {"error": "body"}
    raw_values = {column: body.get(name, 0.0) for column, name in FIELD_NAMES.items()}
    values = {
        c: None if value is None and c in VELOCITY_FIELDS else parse_number(value)
        for c, value in raw_values.items()
    }
    violations = {
        "card_id": not isinstance(body.get("card_id"), str | None),
        "amount": not ("amount" in body and values["amount"] >= 0),
        "velocity": any(math.isnan(values[name] or 0) for name in VELOCITY_FIELDS),
        "component": any(math.isnan(values[name]) for name in PCA_COLUMNS),
    }
    error = next(
        (name for name, is_violated in violations.items() if is_violated), None
    )
    return null_row | (
        {"error": error} if error else {"card_id": body.get("card_id"), **values}
    )


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    # Synthetic payloads, deliberately corrupted by random mutations.
    rng = random.Random(5)
    valid_payload = '{"card_id": "c", "amount": 1.5, "tx_count_1h": 2, "v1": -0.25, "v2": 3e2, "x": [1, {"y": 2}]}'
    tokens = [*'{}[]",:.-+e019 \\\n\t/x', "null", "true", "NaN", "e999", '"1"', ""]
    payloads = [
        *PAYLOADS,
        '{"amount": NaN}',
        '{"amount": 1e999}',
        '{"amount": 1,}',
        '{"amount": 1, "x": Infinity}',
    ]
    for text in rng.choices(
        [valid_payload] * 20 + [payload for payload in PAYLOADS if payload], k=4000
    ):
        offset = rng.randrange(len(text) + 1)
        payloads.append(
            text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(3) :]
        )

    requests_df = make_df(
        spark,
        [make_request(id, 0, payload) for id, payload in enumerate(payloads)],
        REQUESTS_SCHEMA,
    )
    actual = collect_rows(
        parse_unique_requests(requests_df).select(
            "payload", "error", "card_id", *NUMERIC_COLUMNS
        )
    )
    assert_same_rows(
        actual,
        [{"payload": payload} | reference_validate(payload) for payload in payloads],
    )


def test_requests_are_parsed_and_scored_once_without_shuffle(spark, sample_dir):
    responses_df = scoring.score_requests(
        spark.read.parquet(f"{sample_dir}/api_requests.parquet"),
        ModelStore(spark, sample_dir).deployment(),
    )
    plan = get_query_plan(responses_df.filter("error IS NULL"))
    assert (
        plan.count("Generate"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_rerun_does_not_log_duplicate_requests(spark, sample_dir, tmp_path):
    first_batch = [
        make_request(1, 0, '{"amount": 1}'),
        make_request(1, 0, '{"amount": 1}'),
        make_request(2, 0, "{}"),
    ]
    log_path = str(tmp_path / "log")
    rejects_path = str(tmp_path / "rejects")
    for name, batch in (
        ("a", first_batch),
        ("b", [*first_batch, make_request(3, 90000, '{"amount": 2}')]),
    ):
        path = write_rows(tmp_path / f"{name}.parquet", batch, REQUESTS_SCHEMA)
        log_df = scoring.score(spark, path, sample_dir, log_path, rejects_path)
    assert [row["id"] for row in collect_rows(log_df, "id")] == [1, 3]
    assert [
        (row["request_id"], row["error"])
        for row in collect_rows(read_table(spark, rejects_path))
    ] == [(2, "amount")]


@pytest.mark.parametrize(
    ("version", "message"),
    [("v9", "no model"), ("cut", "no readable"), ("quoted", "trees")],
)
def test_deployment_rejects_missing_or_incomplete_model(
    spark, awkward_dir, version, message
):
    with pytest.raises(DataError, match=message):
        ModelStore(spark, awkward_dir).deployment(version)
