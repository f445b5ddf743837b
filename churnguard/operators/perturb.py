"""Seeded noise injection: make a drifted copy of a table, cell by cell.

Each cell is picked with probability `chance` by a repeatable draw of the row
key (salt '<column>:pick'), so the copy is the same on every run and on any
partitioning. Picked numbers move by uniform noise r in [bias - 1, bias + 1)
(salt '<column>:noise'); picked categories are redrawn uniformly from the
column's distinct values (salt '<column>:choice'). Unpicked cells are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.draws import uniform_sql
from churnguard.functions.parsing import nan_to_null_sql
from churnguard.functions.sql import dbl, q, text
from churnguard.operators.prepare import coerce_numeric, dense_positions, long_values, mean_row, string_columns
from churnguard.workspace import materialize

DRIFT_CHANCE = 0.3
BIAS = 0.0
# Domains up to this many values are broadcast as arrays for the redraw.
ARRAY_DOMAIN_LIMIT = 100_000


def _noise(key: str, column: str, bias: float, seed: int) -> str:
    return f"({dbl(bias - 1.0)} + 2D * {uniform_sql(key, f'{column}:noise', seed)})"


def _picked(key: str, column: str, chance: float, seed: int) -> str:
    return f"({uniform_sql(key, f'{column}:pick', seed)} < {dbl(chance)})"


def perturb_float(
    df: DataFrame, columns: Sequence[str], key: str, chance: float = DRIFT_CHANCE, bias: float = BIAS,
    rel_scale: float = 0.1, seed: int = 42,
) -> DataFrame:
    """A picked cell becomes max(0, round(x + r * scale, 2)), scale = rel_scale * the
    column's mean before noise; a picked null becomes 0. NaN is treated as null."""
    df = df.withColumns({c: F.expr(nan_to_null_sql(q(c))) for c in columns})
    means = mean_row(df, columns)
    out = df.crossJoin(F.broadcast(means))
    repl = {}
    for c in columns:
        scale = f"({dbl(rel_scale)} * {q('_mean_' + c)})"
        moved = f"greatest(0D, round({q(c)} + {_noise(key, c, bias, seed)} * {scale}, 2))"
        repl[c] = F.expr(f"CASE WHEN {_picked(key, c, chance, seed)} THEN {moved} ELSE {q(c)} END")
    return out.withColumns(repl).drop(*["_mean_" + c for c in columns])


def perturb_int(
    df: DataFrame, columns: Sequence[str], key: str, chance: float = DRIFT_CHANCE, bias: float = BIAS,
    scale: int = 10, seed: int = 42,
) -> DataFrame:
    """A picked cell becomes max(0, x + trunc(r * scale)); a picked null becomes 0."""
    repl = {}
    for c in columns:
        moved = f"greatest(0, {q(c)} + CAST({_noise(key, c, bias, seed)} * {scale} AS INT))"
        repl[c] = F.expr(f"CASE WHEN {_picked(key, c, chance, seed)} THEN {moved} ELSE {q(c)} END")
    return df.withColumns(repl)


def perturb_categorical(
    df: DataFrame, columns: Sequence[str], key: str, chance: float = DRIFT_CHANCE, seed: int = 42,
    domain: DataFrame | None = None,
) -> DataFrame:
    """A picked cell, null included, becomes the domain value at position
    floor(u * k), k the number of distinct non-null values of the column; it may
    keep its value. Null is never drawn. The domain is fitted on df unless given.

    Domains of up to ARRAY_DOMAIN_LIMIT values are gathered into one broadcast
    row of position-ordered arrays and looked up by index in a single
    projection; a larger domain (an identifier, say) is joined on position.
    There, rows that keep their value get a negative position, different for
    each key, which matches nothing and spreads them over all tasks.
    """
    columns = list(columns)
    if not columns:
        return df
    if domain is None:
        values = materialize(long_values(df, columns).where(F.col("value").isNotNull()))
        sizes = {r["column"]: r["k"] for r in values.groupBy("column").count().withColumnRenamed("count", "k").collect()}
        domain = dense_positions(values, size=sum(sizes.values()))
    else:
        sizes = {r["column"]: r["k"] for r in domain.groupBy("column").agg(F.expr("max(size)").alias("k")).collect()}
    small = [c for c in columns if 0 < sizes.get(c, 0) <= ARRAY_DOMAIN_LIMIT]
    large = [c for c in columns if sizes.get(c, 0) > ARRAY_DOMAIN_LIMIT]
    if large:
        domain = materialize(domain)

    def target(c: str) -> str:
        draw = f"CAST(floor({uniform_sql(key, f'{c}:choice', seed)} * {sizes[c]}) AS INT)"
        return f"(CASE WHEN {_picked(key, c, chance, seed)} THEN {draw} END)"

    out = df
    if small:
        arrays = domain.agg(F.expr("named_struct(" + ", ".join(
            f"'_dom{i}', transform(array_sort(collect_list(CASE WHEN `column` = {text(c)} THEN struct(position, value) END)), e -> e.value)"
            for i, c in enumerate(small)
        ) + ")").alias("_s")).selectExpr("_s.*")
        out = out.crossJoin(F.broadcast(arrays))
        repl = {}
        for i, c in enumerate(small):
            pos = target(c)
            repl[c] = F.expr(f"CASE WHEN {pos} IS NOT NULL THEN element_at(_dom{i}, {pos} + 1) ELSE {q(c)} END")
        out = out.withColumns(repl).drop(*[f"_dom{i}" for i in range(len(small))])
    for i, c in enumerate(large):
        pos, val = f"_pos{i}", f"_val{i}"
        d = domain.where(f"`column` = {text(c)}").selectExpr(f"position AS {pos}", f"value AS {val}")
        out = out.withColumn(pos, F.expr(f"coalesce({target(c)}, -1 - pmod(hash({q(key)}), 1000000000))")).join(d, pos, "left")
        out = out.withColumn(c, F.expr(f"CASE WHEN {pos} >= 0 THEN {val} ELSE {q(c)} END")).drop(pos, val)
    return out.select(*df.columns)


def simulate_drift(
    df: DataFrame,
    key: str = presets.KEY,
    float_columns: Sequence[str] = (presets.MONTHLY_CHARGES, presets.TOTAL_CHARGES),
    int_columns: Sequence[str] = (presets.TENURE,),
    exclude: Sequence[str] = (),
    chance: float = DRIFT_CHANCE,
    bias: float = BIAS,
    seed: int = 42,
) -> DataFrame:
    """A drifted copy of an extract: float noise on the charges, integer noise on
    tenure and a redraw of every text column (identifier and label included
    unless excluded). Text charges are parsed to double first."""
    text_floats = [c for c in float_columns if dict(df.dtypes)[c] == "string"]
    df = coerce_numeric(df, text_floats, to="double")
    out = perturb_float(df, list(float_columns), key, chance, bias, seed=seed)
    out = perturb_int(out, list(int_columns), key, chance, bias, seed=seed)
    texts = string_columns(out, exclude=list(exclude) + [key])
    return perturb_categorical(out, texts, key, chance, seed)
