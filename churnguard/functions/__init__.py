"""Column expressions: number parsing, repeatable draws and equal-width binning,
written as Spark SQL text so wide expressions cost one JVM call each."""

from churnguard.functions.binning import assign_bin, equal_width_edges
from churnguard.functions.draws import draw_bits, uniform
from churnguard.functions.parsing import nan_to_null, parse_decimal, parse_int, valid_number

__all__ = [
    "assign_bin", "equal_width_edges", "draw_bits", "uniform",
    "nan_to_null", "parse_decimal", "parse_int", "valid_number",
]
