"""Read and write decision policies: a tuned threshold and its supporting metrics, stored as JSON."""

import json
import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import VariantType

from cardrisk.functions.columns import ColumnOrName, as_column, let
from cardrisk.functions.confusion import CONFUSION_CELLS
from cardrisk.functions.json_fields import parse_json_number, parse_json_object
from cardrisk.functions.numbers import finite
from cardrisk.schemas import DataError
from cardrisk.sources import files

_log = logging.getLogger(__name__)

# Fields are parsed as variants so that a malformed metric does not make the threshold unreadable.
POLICY_FIELDS = dict.fromkeys(
    ("best_threshold", "best_cost", "confusion_at_best", "cost_fp", "cost_fn"),
    VariantType(),
)

# In memory, a policy is a flat mapping with the fields of `schemas.POLICY_SCHEMA`.
Policy = Mapping[str, float]


def extract_threshold(policy_json: ColumnOrName) -> Column:
    """Extract the threshold from policy JSON. Return null for an incomplete object or if it has no numeric threshold."""
    policy = parse_json_object(as_column(policy_json), POLICY_FIELDS)
    return let(policy["best_threshold"], lambda value: finite(parse_json_number(value)))


def serialize_policy(policy: Policy) -> str:
    """Serialize a policy to JSON, nesting the confusion matrix counts."""
    nested_policy = {
        **policy,
        "confusion_at_best": {cell: policy[cell] for cell in CONFUSION_CELLS},
    }
    return json.dumps({name: nested_policy[name] for name in POLICY_FIELDS}, indent=2)


def write_policy(spark: SparkSession, path: str, policy: Policy) -> None:
    """Atomically write a policy to a JSON file. If the write fails, the previous policy stays readable."""
    files.publish_text(spark, path, serialize_policy(policy))


def read_policy(spark: SparkSession, path: str) -> Policy:
    """Read a policy file. Raise `DataError` if it is missing or has no threshold between 0 and 1."""
    try:
        nested_policy = json.loads(files.read_text(spark, path))
        threshold = float(str(nested_policy["best_threshold"]))
        if not 0 <= threshold <= 1:
            raise ValueError(f"{threshold} is no threshold")
        return {
            **nested_policy.pop("confusion_at_best", {}),
            **nested_policy,
            "best_threshold": threshold,
        }
    except (Py4JJavaError, KeyError, TypeError, ValueError) as error:
        raise DataError(f"cannot read a policy from {path}") from error


def read_threshold_or_default(spark: SparkSession, path: str, default: float) -> float:
    """Return a policy file's threshold, or `default` if it is unreadable. Reports may fall back; scoring must not."""
    try:
        return read_policy(spark, path)["best_threshold"]
    except DataError as error:
        _log.warning("%s; using the threshold %s", error, default)
        return default
