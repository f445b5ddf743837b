"""Looking up a column's values in a dictionary too large to broadcast.

A plain join would shuffle every row by its value, and a value that a third of the rows share would fill
one task. Here the values that occur most often are looked up first; they are few, so their codes are
broadcast, and only rows with rarer values are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.functions.sql import q
from churnguard.workspace import materialize

#: How many values count as frequent.
FREQUENT_VALUES = 10_000
#: Values with more bytes than this are compared by their SHA-256, which bounds what is broadcast.
LONGEST_KEY = 64


def value_key(column: str) -> str:
    """SQL for a short text that is equal for equal values only."""
    value = f"CAST({q(column)} AS STRING)"
    return f"CASE WHEN octet_length({value}) > {LONGEST_KEY} THEN concat('\\0', sha2({value}, 256)) ELSE {value} END"


def look_up(rows: DataFrame, column: str, dictionary: DataFrame, result: str, frequent: int = FREQUENT_VALUES) -> DataFrame:
    """Add `result` to all rows: the entry of the dictionary (value, entry) for the row's `column`.

    Values are compared exactly; a null and a value that isn't listed get null. `dictionary` lists each value
    once. The rows are read once to count their values, and once or twice for the join.
    """
    if dict(dictionary.dtypes)["value"] != "string":
        raise TypeError("dictionary values must be text")
    keyed = rows.withColumn("_key", F.expr(value_key(column)))
    entries = dictionary.where("value IS NOT NULL").selectExpr(f"{value_key('value')} AS _key", f"entry AS {q(result)}")
    counts = keyed.where("_key IS NOT NULL").groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    top = materialize(counts.orderBy(F.desc("_n"), "_key").limit(frequent).select("_key"))
    found = entries.join(F.broadcast(top), "_key")
    known = materialize(top.withColumn("_top", F.lit(True)).join(found, "_key", "left"))
    marked = keyed.join(F.broadcast(known), "_key", "left")
    if top.count() < frequent:
        return marked.drop("_key", "_top")
    done = marked.where("_top OR _key IS NULL").drop("_key", "_top")
    rare = marked.where("_top IS NULL AND _key IS NOT NULL").drop(result, "_top").join(entries, "_key", "left").drop("_key")
    return done.unionByName(rare)
