"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from starlens.functions.numeric import (
    finite_or_null, number_or_zero, pct_change, pct_of, round_exact,
    round_half_up_shortest, round_scaled)

__all__ = ["finite_or_null", "number_or_zero", "pct_change", "pct_of", "round_exact",
           "round_half_up_shortest", "round_scaled"
           ]
