"""Equal-width bin edges and right-closed bin assignment for PSI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnguard.functions.sql import dbl


def equal_width_edges_sql(lo: str, hi: str, num_bins: int = 10, eps: float = 1e-4) -> list[str]:
    """SQL for edges 0..num_bins over [lo, hi]; the outer two are widened by eps.

    Edge i is lo + (hi - lo) * i / num_bins, in that order of arithmetic.
    """
    edges = [f"({lo} + ({hi} - {lo}) * {i} / {num_bins})" for i in range(num_bins + 1)]
    edges[0] = f"({lo} - {dbl(eps)})"
    edges[num_bins] = f"({hi} + {dbl(eps)})"
    return edges


def assign_bin_sql(x: str, inner_edges: list[str]) -> str:
    """SQL for the bin 1..len(inner_edges)+1 of x with right-closed bins (a, b].

    The bin is 1 plus the number of inner edges strictly below x, so a value
    equal to an edge falls in the lower bin. Null or NaN gives null.
    """
    below = " + ".join(f"(CASE WHEN {e} < {x} THEN 1 ELSE 0 END)" for e in inner_edges) or "0"
    return f"(CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) THEN CAST(1 + {below} AS INT) END)"


def equal_width_edges(lo: str, hi: str, num_bins: int = 10, eps: float = 1e-4) -> list[Column]:
    return [F.expr(e) for e in equal_width_edges_sql(lo, hi, num_bins, eps)]


def assign_bin(x: str, inner_edges: list[str]) -> Column:
    return F.expr(assign_bin_sql(x, inner_edges))
