"""Population Stability Index (PSI) between a baseline sample and new samples.

Bins are equal-width over the range pooled from both samples, right-closed, with
the outer edges widened by eps. A bin share of exactly 0 becomes eps; nothing is
renormalised. PSI = sum over bins of (p - q) * ln(p / q).

With `by` columns, the new sample is split into groups (for example one per day)
and each group is compared with its part of the baseline, or with all of it, over
a pooled range of its own. A baseline shared by several groups is sorted once;
every group's bin counts are then read off its running counts, so the cost does
not grow with groups times baseline rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnguard.functions.binning import assign_bin_sql, equal_width_edges_sql
from churnguard.functions.sql import dbl
from churnguard.operators.ordered import global_order
from churnguard.workspace import materialize

DRIFT_THRESHOLD = 0.1


def _values(df: DataFrame, value: str | Column, by: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """The valid values as `_x`, each occurring `_n` times."""
    v = F.col(value) if isinstance(value, str) else value
    n = F.lit(1).cast("bigint") if count is None else F.col(count)
    return df.select(*by, v.cast("double").alias("_x"), n.alias("_n")).where("_x IS NOT NULL AND NOT isnan(_x)")


def _edge_columns(num_bins: int, eps: float, inner_only: bool = False) -> list[Column]:
    edges = equal_width_edges_sql("lo", "hi", num_bins, eps)
    idx = range(1, num_bins) if inner_only else range(num_bins + 1)
    return [F.expr(edges[i]).alias(f"_e{i}") for i in idx]


def _bin_expr(num_bins: int) -> Column:
    return F.expr(assign_bin_sql("_x", [f"_e{i}" for i in range(1, num_bins)])).alias("bin")


def pooled_ranges(
    base: DataFrame, new: DataFrame, by: Sequence[str] = (), num_bins: int = 10, eps: float = 1e-4,
    base_by: Sequence[str] = (),
) -> DataFrame:
    """Per group: sample sizes, pooled lo/hi and the bin edges _e0 .. _e<num_bins>.

    `base` and `new` hold valid values `_x` that occur `_n` times; new also holds
    `by`, and base holds `base_by`, a part of those columns.
    """
    by, base_by = list(by), list(base_by)
    bagg = [F.min("_x").alias("_blo"), F.max("_x").alias("_bhi"), F.sum("_n").alias("_tb")]
    nagg = [F.min("_x").alias("_nlo"), F.max("_x").alias("_nhi"), F.sum("_n").alias("_tn")]
    nstat = new.groupBy(*by).agg(*nagg) if by else new.agg(*nagg)
    if base_by:
        r = nstat.join(base.groupBy(*base_by).agg(*bagg), base_by, "full" if base_by == by else "left")
    else:
        r = nstat.crossJoin(base.agg(*bagg))
    r = r.select(
        *by,
        F.coalesce("_tb", F.lit(0)).alias("n_base"),
        F.coalesce("_tn", F.lit(0)).alias("n_new"),
        F.least("_blo", "_nlo").alias("lo"),
        F.greatest("_bhi", "_nhi").alias("hi"),
    )
    return r.select("*", *_edge_columns(num_bins, eps))


def _histogram(values: DataFrame, ranges: DataFrame, by: Sequence[str], num_bins: int, name: str) -> DataFrame:
    """Counts per (group, bin); each row is binned with its own group's edges."""
    edges = F.broadcast(ranges.select(*by, *[f"_e{i}" for i in range(1, num_bins)]))
    binned = values.join(edges, list(by)).select(*by, _bin_expr(num_bins), "_n")
    return binned.groupBy(*by, "bin").agg(F.sum("_n").alias(name))


def _shared_histogram(base: DataFrame, ranges: DataFrame, by: Sequence[str], base_by: Sequence[str], num_bins: int) -> DataFrame:
    """Counts `_hb` per (group, bin) of a baseline that several groups share.

    The baseline's distinct values and all groups' edges are put in one order
    with running counts. A bin's count is the difference between the running
    counts at its two edges; a value that equals an edge is counted below it.
    """
    by, base_by = list(by), list(base_by)
    own = [c for c in by if c not in base_by]
    kinds = dict(ranges.dtypes)
    values = base.groupBy(*base_by, "_x").agg(F.sum("_n").alias("_n")).selectExpr(
        *base_by, *[f"CAST(NULL AS {kinds[c]}) AS {c}" for c in own], "_x", "1 AS _place", "0 AS _i", "_n"
    )
    inner = "".join(f", named_struct('_x', _e{i}, '_place', 2, '_i', {i})" for i in range(1, num_bins))
    edges = ranges.selectExpr(
        *base_by, *own,
        "inline(array(named_struct('_x', CAST('-Infinity' AS DOUBLE), '_place', 0, '_i', 0)" + inner
        + f", named_struct('_x', CAST('Infinity' AS DOUBLE), '_place', 2, '_i', {num_bins})))",
    ).withColumn("_n", F.lit(0).cast("bigint"))
    running = global_order(values.unionByName(edges), [*base_by, "_x", "_place"], sums=["_n"]).where("_place != 1")
    below = running.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_i", "cum__n"))).alias("_below"))
    return below.selectExpr(
        *by, f"inline(transform(sequence(1, {num_bins}), b -> named_struct('bin', b, '_hb', _below[b] - _below[b - 1])))"
    )


def psi_bins(
    base: DataFrame,
    new: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    num_bins: int = 10,
    eps: float = 1e-4,
    new_value: str | Column | None = None,
    base_by: Sequence[str] = (),
    materialize_samples: bool = False,
    new_count: str | None = None,
) -> DataFrame:
    """Per (group and) bin: bin, n_base, share_base, n_new, share_new, psi.

    Every bin 1..num_bins appears, empty ones with count 0. Shares are floored
    at eps when exactly 0 and are null when their sample is empty. `base_by`
    names those of the `by` columns that the baseline has too: a group is
    compared with the baseline rows that agree on them, without any with all.
    `new_count` names a column with the number of times a row of the new sample counts.
    materialize_samples computes each sample's values once (for samples that
    come from expensive plans, such as model scores).
    """
    by, base_by = list(by), list(base_by)
    b = _values(base, value, base_by)
    n = _values(new, new_value if new_value is not None else value, by, new_count)
    if materialize_samples:
        b, n = materialize(b), materialize(n)
    if not by:
        return _psi_bins_single(b, n, num_bins, eps)
    ranges = pooled_ranges(b, n, by, num_bins, eps, base_by)
    if base_by == by:
        base_hist = _histogram(b, ranges, by, num_bins, "_hb")
    else:
        base_hist = _shared_histogram(b, ranges, by, base_by, num_bins)
    new_hist = _histogram(n, ranges, by, num_bins, "_hn")
    bins = new.sparkSession.range(1, num_bins + 1).selectExpr("CAST(id AS INT) AS bin")
    grid = ranges.select(*by, F.col("n_base").alias("_tb"), F.col("n_new").alias("_tn")).crossJoin(bins)
    t = grid.join(base_hist, by + ["bin"], "left").join(new_hist, by + ["bin"], "left")
    return _shares(t, by, num_bins, eps)


def _shares(t: DataFrame, by: Sequence[str], num_bins: int, eps: float) -> DataFrame:
    def share(n: str, total: str) -> str:
        s = f"try_divide(CAST(coalesce({n}, 0) AS DOUBLE), CAST({total} AS DOUBLE))"
        return f"CASE WHEN {s} = 0 THEN {dbl(eps)} ELSE {s} END"

    t = t.selectExpr(
        *by, "bin",
        "CAST(coalesce(_hb, 0) AS BIGINT) AS n_base", f"{share('_hb', '_tb')} AS share_base",
        "CAST(coalesce(_hn, 0) AS BIGINT) AS n_new", f"{share('_hn', '_tn')} AS share_new",
    )
    return t.selectExpr("*", "(share_base - share_new) * ln(share_base / share_new) AS psi")


def _psi_bins_single(b: DataFrame, n: DataFrame, num_bins: int, eps: float) -> DataFrame:
    """Ungrouped PSI from one tagged union: one aggregate for the range, one for the bins."""
    s = b.selectExpr("_n AS _b", "0L AS _a", "_x").unionByName(n.selectExpr("0L AS _b", "_n AS _a", "_x"))
    r = s.selectExpr("min(_x) AS lo", "max(_x) AS hi", "coalesce(sum(_b), 0L) AS _tb", "coalesce(sum(_a), 0L) AS _tn")
    r = r.select("_tb", "_tn", *_edge_columns(num_bins, eps, inner_only=True))
    hist = (
        s.crossJoin(F.broadcast(r))
        .groupBy(_bin_expr(num_bins))
        .agg(F.sum("_b").alias("_hb"), F.sum("_a").alias("_hn"))
    )
    bins = b.sparkSession.range(1, num_bins + 1).selectExpr("CAST(id AS INT) AS bin")
    t = bins.crossJoin(r.select("_tb", "_tn")).join(hist, "bin", "left")
    return _shares(t, [], num_bins, eps)


def drift_gate(psi: str = "psi", threshold: float = DRIFT_THRESHOLD) -> Column:
    """True when PSI (the named column) is strictly above the threshold; false when it is null."""
    return F.expr(f"coalesce({psi} > {dbl(threshold)}, false)")


def psi_report(
    base: DataFrame,
    new: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    num_bins: int = 10,
    eps: float = 1e-4,
    threshold: float = DRIFT_THRESHOLD,
    new_value: str | Column | None = None,
    base_by: Sequence[str] = (),
    materialize_samples: bool = False,
    new_count: str | None = None,
) -> DataFrame:
    """Per group (or one row): n_base, n_new, psi and drifted = psi > threshold.

    psi is 0 when all values are equal and null when a sample is empty.
    """
    by = list(by)
    table = psi_bins(base, new, value, by, num_bins, eps, new_value, base_by, materialize_samples, new_count)
    return psi_summary(table, by, threshold)


def psi_summary(table: DataFrame, by: Sequence[str] = (), threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Reduce a psi_bins table to one row per group: n_base, n_new, psi, drifted."""
    by = list(by)
    aggs = [F.expr("CAST(sum(n_base) AS BIGINT)").alias("n_base"), F.expr("CAST(sum(n_new) AS BIGINT)").alias("n_new"), F.expr("sum(psi)").alias("psi")]
    out = table.groupBy(*by).agg(*aggs) if by else table.agg(*aggs)
    return out.withColumn("drifted", drift_gate("psi", threshold))


def psi_totals(table: DataFrame) -> DataFrame:
    """Column totals of a PSI table; the psi total is the PSI value."""
    return table.selectExpr(
        "CAST(sum(n_base) AS BIGINT) AS n_base", "sum(share_base) AS share_base",
        "CAST(sum(n_new) AS BIGINT) AS n_new", "sum(share_new) AS share_new", "sum(psi) AS psi",
    )


def tagged_samples(base: DataFrame, new: DataFrame, value: str, key: str, labels: tuple[str, str] = ("base", "new")) -> DataFrame:
    """Both samples in one frame with a `side` tag, keeping key and value."""
    return base.select(F.lit(labels[0]).alias("side"), key, value).unionByName(
        new.select(F.lit(labels[1]).alias("side"), key, value)
    )
