"""Validating scoring requests and unpacking their items.

A request is valid if its body is well-formed JSON of its route's shape, every feature it gives has
the right type, and a batch has an item. Features may be absent or null; other keys may hold
anything.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    map_filter,
    map_values,
    posexplode,
    size,
    transform,
    transform_values,
    when,
)

from hyphae.functions.documents import (
    BOOLEAN,
    NULL,
    NUMERIC_TYPES,
    STRING_TYPE,
    get_json_type,
    members,
    parse_json_document,
    get_json_string,
)
from hyphae.functions.values import is_plain_number
from hyphae.operators.columns import with_columns_evaluated_once
from hyphae.schema import FLAGS, MEASUREMENTS, SERVED_CATEGORIES

SINGLE = "single"
RAW_BATCH = "raw_batch"
ENCODED_BATCH = "encoded_batch"

# The features that the two routes for raw observations take, with their types.
_SHARED_TYPES = dict.fromkeys(SERVED_CATEGORIES, "string") | dict.fromkeys(
    MEASUREMENTS, "double"
)
FEATURE_TYPES = {
    SINGLE: _SHARED_TYPES | dict.fromkeys(FLAGS, "boolean"),
    RAW_BATCH: _SHARED_TYPES | dict.fromkeys((*FLAGS, "season"), "string"),
}
_JSON_KINDS = {"string": (STRING_TYPE,), "double": NUMERIC_TYPES, "boolean": (BOOLEAN,)}


def _is_mistyped(key: Column, value: Column, encoded_names: Sequence[str]) -> Column:
    expected = [(ENCODED_BATCH, list(encoded_names), (*NUMERIC_TYPES, BOOLEAN))] + [
        (route, [name for name in types if types[name] == wanted], kinds)
        for route, types in FEATURE_TYPES.items()
        for wanted, kinds in _JSON_KINDS.items()
    ]
    of_other_kind = coalesce(
        *(
            when(
                (col("route") == route) & key.isin(names),
                ~get_json_type(value).isin(NULL, *kinds),
            )
            for route, names, kinds in expected
            if names
        )
    )
    is_quoted_number = key.isin(*MEASUREMENTS) & is_plain_number(get_json_string(value))
    return of_other_kind & ~is_quoted_number.eqNullSafe(True)


def validate(requests: DataFrame, encoded_names: Sequence[str] = ()) -> DataFrame:
    """Add `items`, each a map of JSON values, and `problem`, null for a valid request.

    `encoded_names` are the features that the encoded route knows. Only invalid requests keep their
    body.
    """
    route = col("route")
    fields = col("fields")
    items = col("items")
    listed = fields["items"].try_cast("array<map<string,variant>>")
    unpacked = (
        when(route == SINGLE, array(fields))
        .when(route == RAW_BATCH, listed)
        .when(
            route == ENCODED_BATCH,
            transform(listed, lambda item: members(item["features"])),
        )
    )

    def has_mistyped_feature(item: Column) -> Column:
        return (
            size(map_filter(item, lambda k, v: _is_mistyped(k, v, encoded_names))) > 0
        )

    problem = (
        when(~route.isin(SINGLE, RAW_BATCH, ENCODED_BATCH), "unknown_route")
        .when(isnull("body"), "no_body")
        .when(fields.isNull(), "not_a_json_object")
        .when(items.isNull() | (size(items) == 0), "no_items")
        .when(exists(items, lambda item: item.isNull()), "malformed_item")
        .when(exists(items, has_mistyped_feature), "wrong_type")
    )
    parsed = with_columns_evaluated_once(
        requests, fields=members(parse_json_document("body"))
    )
    checked = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, items=unpacked), problem=problem
    )
    return checked.drop("fields").withColumn(
        "body", when(isnotnull("problem"), col("body"))
    )


def invalid_requests(checked: DataFrame) -> DataFrame:
    """The validated requests that failed, as they came and with the `reason`."""
    failed = checked.filter(isnotnull("problem"))
    return failed.drop("items").withColumnRenamed("problem", "reason")


def valid_items(checked: DataFrame, route: str) -> DataFrame:
    """One row per `item` of a route's valid requests, numbered from 0 in `item_no`."""
    valid = checked.filter(isnull("problem") & (col("route") == route))
    return valid.select(
        "request_id", "received_at", posexplode("items").alias("item_no", "item")
    )


def observations(checked: DataFrame, route: str) -> DataFrame:
    """`valid_items` of a route for raw observations, with one typed column per feature."""
    features = {
        name: col("item")[name].cast(kind)
        for name, kind in FEATURE_TYPES[route].items()
    }
    return valid_items(checked, route).withColumns(features).drop("item")


def encoded_rows(checked: DataFrame, names: Sequence[str]) -> DataFrame:
    """`valid_items` of the encoded route, with the numbers they give for `names` in `given`."""
    item, given = col("item"), col("given")
    known = map_filter(item, lambda key, _: key.isin(list(names)))
    numbers = transform_values(known, lambda _, value: value.cast("double"))
    n_given = size(array_compact(map_values(given)))
    return with_columns_evaluated_once(
        valid_items(checked, ENCODED_BATCH), given=numbers
    ).select(
        "request_id",
        "item_no",
        (len(names) - n_given).alias("n_absent"),
        (size(item) - size(given)).alias("n_ignored"),
        given,
    )


def count_requests(checked: DataFrame, by: Sequence[str]) -> DataFrame:
    """How many validated requests came, succeeded and failed, and how many items were scored.

    A request counts once however often it came; only its outcome is shuffled for that.
    """
    n_items = when(isnull("problem"), size("items")).otherwise(0).alias("n_items")
    outcomes = checked.select("request_id", *by, n_items).distinct()
    return outcomes.groupBy(*by).agg(
        count("*").alias("n_total"),
        count_if(col("n_items") > 0).alias("n_successful"),
        count_if(col("n_items") == 0).alias("n_failed"),
        F.sum("n_items").alias("n_items"),
    )
