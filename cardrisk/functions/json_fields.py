"""Strict parsing of JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cardrisk.functions.columns import let
from cardrisk.functions.numbers import is_decimal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse `text` into a struct of `fields`; return null unless it is exactly one JSON object matching their types.

    Keys must match exactly, and the last occurrence of a duplicate key is used. Unlike other types, a variant field
    distinguishes an absent field (SQL null) from a JSON null, and a number from a string.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in an
    array between two sentinels derived from its hash. Only a single complete value leaves both sentinels in position.
    """
    item_schema = StructType(
        [
            StructField(name, dtype)
            for name, dtype in {"_seal": VariantType(), **fields}.items()
        ]
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("broken", StringType())
    )

    def parse_with_sentinels(sentinel: Column) -> Column:
        def extract_body(document: Column) -> Column:
            first, body, last = (F.get(document["items"], index) for index in range(3))
            sentinels_match = (first["_seal"].try_cast("long") == sentinel) & (
                last["_seal"].try_cast("long") == sentinel
            )
            return F.when(document["broken"].isNull() & sentinels_match, body)

        sentinel_json = F.concat(
            F.lit('{"_seal":'), sentinel.cast("string"), F.lit("}")
        )
        wrapped = F.concat(
            F.lit('{"items":['),
            sentinel_json,
            F.lit(","),
            text,
            F.lit(","),
            sentinel_json,
            F.lit("]}"),
        )
        return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_body)

    return let(F.xxhash64(text), parse_with_sentinels)


def parse_json_number(value: Column) -> Column:
    """Cast a variant holding a JSON number or quoted decimal to double, otherwise null. Overflow yields infinity."""

    def cast_if_numeric(variant_type: Column) -> Column:
        is_number = (variant_type != "BOOLEAN") & (
            (variant_type != "STRING") | is_decimal(value.cast("string"))
        )
        return F.when(is_number, value.try_cast("double"))

    return let(F.schema_of_variant(value), cast_if_numeric)
