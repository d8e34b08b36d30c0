"""Numeric column expressions that stay inside Spark's generated code.

They avoid the two ANSI-mode traps of price data: division by zero raises,
and logs of non-positive values are undefined.  Both become NULL here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon of a double: the floor of the denominator in MAPE.
DOUBLE_EPS = 2.220446049250313e-16

# Trading days per year used to annualize daily rates (not compounded).
TRADING_DAYS = 252


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is zero or NULL."""
    return F.try_divide(num, F.when(den != 0, den))


def log10_pos(c: Column) -> Column:
    """log10 of a positive value, else NULL."""
    return F.when(c > 0, F.log10(c))


def ln_pos(c: Column) -> Column:
    """Natural log of a positive value, else NULL."""
    return F.when(c > 0, F.log(c))


def log_pos(c: Column, base: str) -> Column:
    """Log of a positive value in base ``'10'`` or ``'e'``."""
    if base == "10":
        return log10_pos(c)
    if base == "e":
        return ln_pos(c)
    raise ValueError("base must be '10' or 'e'")


def exp_base(c: Column, base: str) -> Column:
    """Inverse of :func:`log_pos`: ``10**c`` or ``e**c``."""
    if base == "10":
        return F.pow(F.lit(10.0), c)
    if base == "e":
        return F.exp(c)
    raise ValueError("base must be '10' or 'e'")


def growth_pct(slope: Column, base: str) -> Column:
    """Daily growth in percent implied by a slope on the log scale."""
    return (exp_base(slope, base) - F.lit(1.0)) * F.lit(100.0)


# Coefficients of Wichura's algorithm AS 241 (PPND16, Applied Statistics
# 37(3), 1988) for the standard normal quantile, lowest order first.  Region
# |p - 0.5| <= 0.425 uses A/B; the tails use C/D when r <= 5, else E/F.
AS241_A = [
    3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
    4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3,
]
AS241_B = [
    1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
    2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3,
]
AS241_C = [
    1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
    1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4,
]
AS241_D = [
    1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
    1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9,
]
AS241_E = [
    6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
    2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7,
]
AS241_F = [
    1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
    7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15,
]


def _horner_sql(coeffs: list[float], x: str) -> str:
    expr = repr(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        expr = f"({expr} * {x} + {c!r})"
    return expr


def normal_quantile_sql(p: str) -> str:
    """SQL text of the standard normal quantile of expression ``p``.

    The same text runs in Spark SQL and DuckDB, so an oracle query can use
    exactly the polynomial the operator uses.  ``p`` must lie in (0, 1).
    """
    q = f"(({p}) - 0.5)"
    r_mid = f"(0.180625 - {q} * {q})"
    central = f"({q} * {_horner_sql(AS241_A, r_mid)} / {_horner_sql(AS241_B, r_mid)})"
    tail_r = f"sqrt(-ln(CASE WHEN {q} < 0 THEN ({p}) ELSE 1.0 - ({p}) END))"
    near = f"({_horner_sql(AS241_C, f'({tail_r} - 1.6)')} / {_horner_sql(AS241_D, f'({tail_r} - 1.6)')})"
    far = f"({_horner_sql(AS241_E, f'({tail_r} - 5.0)')} / {_horner_sql(AS241_F, f'({tail_r} - 5.0)')})"
    tail = f"(CASE WHEN {tail_r} <= 5.0 THEN {near} ELSE {far} END)"
    return (
        f"(CASE WHEN abs({q}) <= 0.425 THEN {central} "
        f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)"
    )


def normal_quantile(col_name: str) -> Column:
    """Standard normal quantile of a probability column, as a JVM expression."""
    return F.expr(normal_quantile_sql(f"`{col_name}`"))
