"""Cleaning and encoding operators for tabular extracts.

All operators take and return DataFrames and take column names as arguments.
Whole-table statistics (means, dictionaries) are computed as aggregates and joined
back as one-row or small tables; nothing is collected to the driver except a few
sizes used to choose a join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnguard.functions.parsing import decimal_text_sql, nan_to_null_sql, parse_decimal_sql, parse_int_sql
from churnguard.functions.sql import q, text
from churnguard.operators.lookup import look_up
from churnguard.workspace import materialize

# Dictionaries up to this many entries are applied as broadcast maps in one
# projection; beyond it, the columns with most values are joined.
MAP_ENCODE_LIMIT = 200_000


# ---------------------------------------------------------------- parsing


def coerce_numeric(df: DataFrame, columns: Sequence[str], to: str = "double") -> DataFrame:
    """Parse text columns as numbers in place; bad text becomes null.

    to='double' keeps the parsed value; to='int' truncates toward zero and
    nulls values outside the int range.
    """
    parse = parse_int_sql if to == "int" else parse_decimal_sql
    return df.withColumns({c: F.expr(parse(q(c))) for c in columns})


def nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given (default: all floating) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.expr(nan_to_null_sql(q(c))) for c in columns})


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the string columns of df, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


# ---------------------------------------------------------------- means


def mean_row(df: DataFrame, columns: Sequence[str], prefix: str = "_mean_") -> DataFrame:
    """One-row DataFrame with the mean of each column (nulls skipped)."""
    return df.selectExpr(*[f"avg({q(c)}) AS {q(prefix + c)}" for c in columns])


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column, n (non-null values), mean. NaN counts as null."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null_sql(f"CAST({q(c)} AS DOUBLE)")
        aggs += [f"count({v}) AS n{i}", f"avg({v}) AS m{i}"]
    row = df.selectExpr(*aggs)
    entries = ", ".join(f"named_struct('column', {text(c)}, 'n', n{i}, 'mean', m{i})" for i, c in enumerate(columns))
    return row.selectExpr(f"inline(array({entries}))")


def impute_mean(df: DataFrame, columns: Sequence[str], fill_column_suffix: str | None = None) -> DataFrame:
    """Fill nulls of each column with its whole-table mean.

    On an integer column the mean is truncated toward zero before filling. An
    all-null column stays null. With fill_column_suffix, the fill value is also
    kept in a column named <column><suffix>.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    means = mean_row(df, columns)
    out = df.crossJoin(F.broadcast(means))
    fills = {}
    for c in columns:
        m = q("_mean_" + c)
        fills[c] = f"CAST({m} AS {types[c].simpleString()})" if isinstance(types[c], T.IntegralType) else m
    out = out.withColumns({c: F.expr(f"coalesce({q(c)}, {fills[c]})") for c in columns})
    if fill_column_suffix is not None:
        out = out.withColumns({c + fill_column_suffix: F.expr(fills[c]) for c in columns})
    return out.drop(*["_mean_" + c for c in columns])


def fill_with_mean_of(df: DataFrame, source: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill the nulls of every column with the mean of one column.

    Integer columns widen to double; text columns get the mean's shortest
    decimal text. Only null cells change.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c != source] + [source]
    means = mean_row(df, [source], prefix="_fill_")
    m = q("_fill_" + source)
    out = df.crossJoin(F.broadcast(means))
    types = {f.name: f.dataType for f in df.schema.fields}
    repl = {}
    for c in columns:
        t = types[c]
        if isinstance(t, T.StringType):
            repl[c] = F.expr(f"coalesce({q(c)}, {decimal_text_sql(m)})")
        elif isinstance(t, T.NumericType):
            repl[c] = F.expr(f"coalesce(CAST({q(c)} AS DOUBLE), {m})")
    return out.withColumns(repl).drop("_fill_" + source)


# ---------------------------------------------------------------- dictionaries


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct (column, value) pairs of the given columns, nulls included."""
    return df.selectExpr(*[f"CAST({q(c)} AS STRING) AS {q(c)}" for c in columns]).unpivot([], list(columns), "column", "value").distinct()


# Up to this many distinct (column, value) pairs, positions come from one window
# per column; above it, from range partitions with offsets (see dense_positions).
WINDOW_RANK_LIMIT = 1_000_000


def _ranged(values: DataFrame, group: str, value: str) -> DataFrame:
    """Range partition (group, value) pairs and freeze each row's partition id."""
    spark = values.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(values.repartitionByRange(parts, group, value).withColumn("_pid", F.spark_partition_id()))


def _range_positions(values: DataFrame, group: str, value: str) -> DataFrame:
    ranged = _ranged(values, group, value)
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        group,
        "_pid",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_pid")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_size"),
    )
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid", group).orderBy(value)))
    return local.join(F.broadcast(offsets), ["_pid", group]).select(
        group,
        value,
        (F.col("_offset") + F.col("_rn") - 1).cast("int").alias("position"),
        F.col("_size").cast("int").alias("size"),
    )


def _window_positions(values: DataFrame, group: str, value: str) -> DataFrame:
    return values.select(
        group,
        value,
        (F.row_number().over(Window.partitionBy(group).orderBy(value)) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(group)).cast("int").alias("size"),
    )


def dense_positions(values: DataFrame, group: str = "column", value: str = "value", size: int | None = None) -> DataFrame:
    """0-based position of each value within its group in byte order, and the group size.

    `values` holds distinct non-null (group, value) pairs; `size` is their count
    when known. Up to WINDOW_RANK_LIMIT pairs are ranked with one window per
    group. Larger sets are range partitioned, ranked within each range and
    shifted by the counts of the earlier ranges of the same group, so no group
    is ever sorted in one task, however many values it has; the offsets table
    has at most one row per (range, group) and is broadcast.
    """
    if size is None:
        values = materialize(values)
        size = values.count()
    if size <= WINDOW_RANK_LIMIT:
        return _window_positions(values, group, value)
    return _range_positions(values, group, value)


def category_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each column with their byte-order position and the column's size."""
    values = long_values(df, columns).where(F.col("value").isNotNull())
    return dense_positions(values)


# Up to this many distinct (column, value) pairs are gathered into a local table
# in the same pass that finds them; more are written out and ranked in ranges.
LOCAL_PAIRS_LIMIT = 100_000
# A value with more bytes is never gathered.
LOCAL_VALUE_BYTES = 256


def distinct_pairs(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Distinct (column, value) pairs and their number, in one pass over df.

    The pass stops collecting after LOCAL_PAIRS_LIMIT + 1 pairs; a set that
    small is kept as a local table. A larger one, or one with long values, is
    written to the shared folder.
    """
    pairs = long_values(df, columns)
    long = F.octet_length("value") > LOCAL_VALUE_BYTES
    head = pairs.select("column", F.when(~F.coalesce(long, F.lit(False)), F.col("value")).alias("value"), long.alias("long")).limit(LOCAL_PAIRS_LIMIT + 1).collect()
    if len(head) <= LOCAL_PAIRS_LIMIT and not any(r["long"] for r in head):
        return df.sparkSession.createDataFrame([r[:2] for r in head], pairs.schema), len(head)
    pairs = materialize(pairs)
    return pairs, pairs.count()


def fit_dictionary_sized(df: DataFrame, columns: Sequence[str], style: str = "dense") -> tuple[DataFrame, int]:
    """fit_dictionary, also returning the number of dictionary entries."""
    pairs, size = distinct_pairs(df, columns)
    positions = dense_positions(pairs.where(F.col("value").isNotNull()), size=size)
    nulls = pairs.where(F.col("value").isNull()).select("column", F.lit(1).alias("_has_null"))
    if style == "codes":
        coded = positions.select("column", "value", F.col("position").alias("code"))
        null_rows = nulls.select("column", F.lit(None).cast("string").alias("value"), F.lit(-1).alias("code"))
    else:
        coded = positions.join(F.broadcast(nulls), "column", "left").select(
            "column", "value", (F.col("position") + 1 + F.coalesce(F.col("_has_null"), F.lit(0))).alias("code")
        )
        null_rows = nulls.select("column", F.lit(None).cast("string").alias("value"), F.lit(1).alias("code"))
    return coded.unionByName(null_rows).select("column", "value", F.col("code").cast("int")), size


def fit_dictionary(df: DataFrame, columns: Sequence[str], style: str = "dense") -> DataFrame:
    """Fit a category dictionary (column, value, code) over the given text columns.

    style='dense': dense rank from 1 in byte order with null first, so null is a
    category with code 1 when the column has one.
    style='codes': position from 0 over non-null values; null maps to -1.
    The table is scanned once, for its distinct pairs.
    """
    return fit_dictionary_sized(df, columns, style)[0]


def dictionary_maps(dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row table of lookup maps: per column a value->code map, the null code and the overflow code.

    The overflow code, 1 + the highest code, is what a value missing from the
    dictionary gets.
    """
    fields = []
    for i, c in enumerate(columns):
        is_c = f"`column` = {text(c)}"
        fields += [
            f"'_map{i}', map_from_entries(collect_list(CASE WHEN {is_c} AND value IS NOT NULL THEN struct(value, code) END))",
            f"'_null{i}', min(CASE WHEN {is_c} AND value IS NULL THEN code END)",
            f"'_over{i}', coalesce(max(CASE WHEN {is_c} THEN code END), 0) + 1",
        ]
    return dictionary.agg(F.expr("named_struct(" + ", ".join(fields) + ")").alias("_s")).selectExpr("_s.*")


def map_lookup_sql(raw: str, i: int) -> str:
    """SQL for the code of a raw value from the i-th map of a dictionary_maps row."""
    return (
        f"(CASE WHEN {raw} IS NULL THEN coalesce(_null{i}, _over{i}) "
        f"ELSE coalesce(try_element_at(_map{i}, {raw}), _over{i}) END)"
    )


def _encode_with_maps(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns by their codes in one projection, with the dictionary broadcast as maps."""
    maps = dictionary_maps(dictionary, columns)
    maps = df.sparkSession.createDataFrame(maps.collect(), maps.schema)
    out = df.crossJoin(F.broadcast(maps))
    out = out.withColumns({c: F.expr(map_lookup_sql(f"CAST({q(c)} AS STRING)", i)) for i, c in enumerate(columns)})
    return out.drop(*[f"_{k}{i}" for i in range(len(columns)) for k in ("map", "null", "over")])


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    max_map_entries: int = MAP_ENCODE_LIMIT,
    size: int | None = None,
) -> DataFrame:
    """Replace each text column by its code in the dictionary (column, value, code).

    Matching is exact. A null takes the null code when the dictionary lists one;
    any value not listed gets 1 + the highest code of its column. Columns with
    few values are coded together in a single projection, from maps that are
    built once and held as a local one-row table. The columns with most values
    are looked up in their part of the dictionary one by one (see
    churnguard.operators.lookup) when all maps together would have over
    max_map_entries entries. `size`, the number of dictionary entries, saves
    counting them when known.
    """
    columns = list(columns)
    if size is None or size > max_map_entries:
        own = dictionary.where(F.col("column").isin(columns)).groupBy("column")
        found = own.agg(F.count(F.lit(1)).alias("n"), (F.max("code") + 1).alias("over"), F.expr("min(CASE WHEN value IS NULL THEN code END)").alias("null"))
        known = {r["column"]: r for r in found.collect()}
        mapped, entries = [], 0
        for c in sorted(columns, key=lambda c: known[c]["n"] if c in known else 0):
            entries += known[c]["n"] if c in known else 0
            mapped += [c] if entries <= max_map_entries else []
    else:
        mapped = columns
    out = _encode_with_maps(df, dictionary.where(F.col("column").isin(mapped)), mapped) if mapped else df
    for c in columns:
        if c in mapped:
            continue
        if out is not df:
            out = materialize(out)
        listed = dictionary.where(F.col("column") == F.lit(c)).select("value", F.col("code").alias("entry"))
        over = known[c]["over"]
        missing = over if known[c]["null"] is None else known[c]["null"]
        out = look_up(out, c, listed, "_code").withColumn(c, F.expr(f"CASE WHEN {q(c)} IS NULL THEN {missing} ELSE coalesce(_code, {over}) END")).drop("_code")
    return out


def encode_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes from 0 over each column's distinct non-null values in byte order; null is -1."""
    dictionary, size = fit_dictionary_sized(df, columns, style="codes")
    return encode(df, dictionary, columns, size=size)


# ---------------------------------------------------------------- whole preparations


def prepare_extract(
    df: DataFrame,
    total_charges: str,
    identifier: str,
    text_columns: Sequence[str],
    float_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The live preparation: all-numeric table plus the fitted state.

    TotalCharges is parsed and truncated to int and its nulls get the truncated
    whole-table mean; the identifier is dropped; each text column becomes its
    dense rank (null first). Float columns keep their values with NaN as null.
    Returns (prepared, dictionary, fill) where fill is a one-row table with the
    TotalCharges fill value. The fill value and the dictionary are fitted
    eagerly (two aggregates); the prepared table is then a single projection.
    """
    df = coerce_numeric(df, [total_charges], to="int")
    df = nan_as_null(df, float_columns)
    fill = mean_row(df, [total_charges], prefix="_fill_").select(
        F.col("_fill_" + total_charges).cast("int").alias("fill_value")
    )
    value = fill.first()["fill_value"]
    fill = df.sparkSession.createDataFrame([(value,)], "fill_value int")
    filled = df.withColumn(
        total_charges, F.expr(f"coalesce({q(total_charges)}, CAST({'NULL' if value is None else value} AS INT))")
    ).drop(identifier)
    dictionary, size = fit_dictionary_sized(df, text_columns, style="dense")
    return encode(filled, dictionary, text_columns, size=size), dictionary, fill


def prepare_extract_float(
    df: DataFrame,
    total_charges: str,
    identifier: str,
    text_columns: Sequence[str],
    numeric_columns: Sequence[str],
) -> DataFrame:
    """The alternative preparation: TotalCharges as double, every numeric gap
    filled with the TotalCharges mean, text coded from 0 with null as -1."""
    df = coerce_numeric(df, [total_charges], to="double")
    df = nan_as_null(df, [c for c, t in df.dtypes if t in ("double", "float")])
    filled = fill_with_mean_of(df.drop(identifier), total_charges, list(numeric_columns) + [total_charges])
    dictionary, size = fit_dictionary_sized(df, text_columns, style="codes")
    return encode(filled, dictionary, text_columns, size=size)
