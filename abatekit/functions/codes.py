"""Domain codes and numeric helpers as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last year of the old reporting era (numeric efficiency, concentration class, old codes).
OLD_ERA_LAST_YEAR = 2004

# The efficiency bands, best first.
BANDS = ("E1", "E2", "E3", "E4", "E5", "E6")

# Upper bounds (percent, inclusive) of the bands E6, E5, E4, E3, E2; above the last is E1.
BAND_LIMITS = ((50.0, "E6"), (95.0, "E5"), (99.0, "E4"), (99.99, "E3"), (99.9999, "E2"))

# Kilograms per reported unit of measure.
KG_PER_UNIT = {"Pounds": 0.453592, "Grams": 0.001}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def efficiency_band(c) -> Column:
    """Band of |efficiency|; NaN and null give null, anything above 99.9999 is E1."""
    if isinstance(c, str):
        return F.expr(efficiency_band_sql("`" + c.replace("`", "``") + "`"))
    c = _c(c)
    a = F.abs(c)
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
    for limit, band in BAND_LIMITS:
        expr = expr.when(a <= F.lit(limit), F.lit(band))
    return expr.otherwise(F.lit("E1"))


def efficiency_band_sql(value: str) -> str:
    """SQL text of ``efficiency_band`` for an expression given as SQL text."""
    v = f"({value})"
    whens = " ".join(f"WHEN abs({v}) <= {limit} THEN '{band}'" for limit, band in BAND_LIMITS)
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL {whens} ELSE 'E1' END)"


def round_half_up(c, places: int) -> Column:
    """Round half away from zero at `places` decimals: sign(x)*floor(|x|*10^d + 0.5)/10^d.

    Values so large that a double holds no such decimals stay as they are.
    """
    c = _c(c)
    scale = float(10 ** places)
    whole = F.abs(c) * F.lit(scale) >= F.lit(2.0 ** 52)
    return F.when(whole, c.cast("double")).otherwise(
        F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale))


def to_kilograms(value, unit) -> Column:
    """Pounds and grams to kilograms; any other unit is passed through unchanged."""
    value, unit = _c(value), _c(unit)
    expr = F.when(F.lit(False), value)
    for name, factor in KG_PER_UNIT.items():
        expr = expr.when(unit == F.lit(name), value * F.lit(factor))
    return expr.otherwise(value)


def keyed_uniform(seed, purpose: str, *keys) -> Column:
    """Uniform in (0, 1) fixed by a seed, a purpose tag and the row key.

    The first 13 hex digits of md5(seed|purpose|key...) give a 52-bit integer h;
    the draw is (h + 0.5) / 2^52.  It depends on data only, never on partitioning.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_c(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("\u0000")) for p in parts]))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 52))


# Coefficients of Wichura's AS241 (PPND16) rational approximations, in published order.
_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3)
_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3)
_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4)
_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9)
_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15)


def _poly(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[-1])
    for a in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(a)
    return acc


def normal_quantile(p) -> Column:
    """Inverse standard normal CDF (Wichura, AS 241, about 1e-16 relative accuracy).

    Null outside the open interval (0, 1).
    """
    p = _c(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r_tail - F.lit(1.6)) / _poly(_D, r_tail - F.lit(1.6))
    far = _poly(_E, r_tail - F.lit(5.0)) / _poly(_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= F.lit(5.0), near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    valid = (p > F.lit(0.0)) & (p < F.lit(1.0))
    return F.when(~valid | p.isNull(), F.lit(None).cast("double")) \
        .when(F.abs(q) <= F.lit(0.425), central).otherwise(tail)


def with_normal_quantile(df, p, name: str):
    """Add ``name`` = inverse normal CDF of column ``p``, staged through helper columns.

    Staging keeps each generated expression small, so whole-stage code
    generation does not grow past the JVM method-size limit inside aggregates.
    """
    t = f"_{name}"
    df = df.withColumn(f"{t}_p", _c(p)).withColumn(f"{t}_q", F.col(f"{t}_p") - F.lit(0.5))
    df = df.withColumn(f"{t}_rc", F.lit(0.180625) - F.col(f"{t}_q") * F.col(f"{t}_q"))
    df = df.withColumn(f"{t}_rt", F.sqrt(-F.log(F.least(F.col(f"{t}_p"), F.lit(1.0) - F.col(f"{t}_p")))))
    central = F.col(f"{t}_q") * _poly(_A, F.col(f"{t}_rc")) / _poly(_B, F.col(f"{t}_rc"))
    rt = F.col(f"{t}_rt")
    near = _poly(_C, rt - F.lit(1.6)) / _poly(_D, rt - F.lit(1.6))
    far = _poly(_E, rt - F.lit(5.0)) / _poly(_F, rt - F.lit(5.0))
    tail = F.when(rt <= F.lit(5.0), near).otherwise(far)
    tail = F.when(F.col(f"{t}_q") < 0, -tail).otherwise(tail)
    pc = F.col(f"{t}_p")
    valid = pc.isNotNull() & (pc > F.lit(0.0)) & (pc < F.lit(1.0))
    value = F.when(~valid, F.lit(None).cast("double")) \
        .when(F.abs(F.col(f"{t}_q")) <= F.lit(0.425), central).otherwise(tail)
    return df.withColumn(name, value).drop(f"{t}_p", f"{t}_q", f"{t}_rc", f"{t}_rt")


def lognormal_params(mean, sd):
    """Method-of-moments lognormal fit: (mu, sigma) from a mean and standard deviation."""
    m, s = _c(mean), _c(sd)
    mu = F.log(m * m / F.sqrt(s * s + m * m))
    sigma = F.sqrt(F.log1p(s * s / (m * m)))
    return mu, sigma


Z_95 = 1.959963984540054
LN10 = math.log(10.0)
