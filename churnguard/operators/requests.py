"""Operators for the scoring request log: deduplication, validation and parsing.

The log is delivered at least once, so a message may be stored more than once;
copies share their request_id and are identical. Message bodies are JSON text
parsed with a declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnguard import presets


def dedupe(df: DataFrame, key: str = "request_id", count_name: str | None = None) -> DataFrame:
    """One row per key. Copies are identical, so any one is kept; with count_name
    the number of stored copies is added. Partial aggregation keeps the shuffle
    to one row per key per partition, however often a key repeats."""
    others = [c for c in df.columns if c != key]
    aggs = [F.first(c).alias(c) for c in others]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs).select(key, *others, *([count_name] if count_name else []))


def body_reason(body: Column, required: Sequence[str] = presets.REQUIRED_BODY_FIELDS) -> Column:
    """'empty', 'not_json', 'missing_field' or 'ok' for a message body.

    A body is JSON when it is exactly one object. Spark's JSON functions stop after
    the first value and take single quotes, so two more things are checked: put
    into a list, alone and before another value, the body adds one element each
    time, and no single quote stands outside a string. The rarer checks are made only
    for bodies with the characters that call for them. A required field must be
    present as a key; a JSON null counts.
    """
    blank = F.lit(" \t\n\r\f\u000b")
    opens = body.startswith("{") | F.ltrim(body, blank).startswith("{")
    closes = body.endswith("}") | F.rtrim(body, blank).endswith("}")
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    quoted = F.regexp_replace(body, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "").contains("'")
    whole = F.coalesce(followed & (~body.contains("]") | alone) & (~body.contains("'") | ~quoted), F.lit(False))
    # The keys are named once, since every mention would parse the body again; without keys the result is null.
    absent = F.array_except(F.array(*map(F.lit, required)).cast("array<string>"), F.json_object_keys(body))
    has_all = F.elt(F.least(F.array_size(absent), F.lit(1)) + 1, F.lit("ok"), F.lit("missing_field"))
    return (
        F.when(body.isNull() | (~opens & (F.trim(body, blank) == "")), "empty")
        .when(~(opens & closes & whole), "not_json")
        .otherwise(F.coalesce(has_all, F.lit("not_json")))
    )


def parse_body(body: Column, schema: T.StructType = presets.BODY_SCHEMA) -> Column:
    """The body as a struct of the declared schema; absent fields are null."""
    return F.from_json(body, schema)


def validated(df: DataFrame, body: str = "body") -> DataFrame:
    """Add `reason` and `valid` to each message."""
    return df.withColumn("reason", body_reason(F.col(body))).withColumn("valid", F.col("reason") == "ok")


def parsed_fields(df: DataFrame, body: str = "body", schema: T.StructType = presets.BODY_SCHEMA) -> DataFrame:
    """Add the body's fields as top-level columns (body customerID as body_customerID).

    The body is parsed in a step of its own: fields taken straight from the parser
    would each parse it again.
    """
    names = {f.name: "body_customerID" if f.name == presets.CUSTOMER else f.name for f in schema.fields}
    parsed = df.withColumn("_parsed", parse_body(F.col(body), schema))
    return parsed.withColumns({name: F.col("_parsed").getField(f) for f, name in names.items()}).drop("_parsed")
