"""Industry-code closeness without pairing every industry with every other.

The *tier* of two industry codes is 6 when they are equal, otherwise the
number of leading characters they share when that is at least 2, otherwise 0.
Tiers are exclusive: a donor is in exactly one tier of a recipient.

Two plan shapes replace an all-pairs comparison:

* ``prefix_keys`` — for "best non-empty tier" questions.  Donors are
  aggregated per code prefix; a recipient joins on its own prefixes and keeps
  the longest that exists.  Rows per recipient: at most six.
* ``tier_groups`` — for questions about one exact tier.  Donors sharing
  exactly t characters with a recipient share its first t characters and
  differ in character t+1, so donors are pre-reduced per (first t characters,
  character t+1) group and a recipient joins its own t-prefix, dropping the
  group of its own next character.  Rows per recipient: at most
  1 + 4*10 + 100 groups, independent of how many donors there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix lengths between "equal" (6) and "unrelated" (0).
PARTIAL_TIERS = (5, 4, 3, 2)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naics_tier(a, b) -> Column:
    """Tier of two industry codes: 6 equal, 5..2 shared leading characters, else 0."""
    a, b = _c(a), _c(b)
    expr = F.when(a == b, F.lit(6))
    for t in PARTIAL_TIERS:
        shared = ((F.substring(a, 1, t) == F.substring(b, 1, t))
                  & (F.length(a) >= t) & (F.length(b) >= t))
        expr = expr.when(shared, F.lit(t))
    return F.when(a.isNotNull() & b.isNotNull(), expr.otherwise(F.lit(0)))


def _name(c) -> str:
    return "`" + c.replace("`", "``") + "`"


def prefix_keys(naics: str = "naics") -> Column:
    """Array of (k, prefix) for k = 6 (whole code), 5..2 (when long enough) and 0 ('').

    A row without a code still belongs to the k = 0 group (everyone).  Built as
    one SQL expression.
    """
    n = _name(naics)
    items = [f"named_struct('k', 6, 'prefix', {n})"]
    items += [f"CASE WHEN length({n}) >= {t} THEN named_struct('k', {t}, 'prefix', substring({n}, 1, {t})) END"
              for t in PARTIAL_TIERS]
    everyone = "named_struct('k', 0, 'prefix', '')"
    return F.expr(f"CASE WHEN {n} IS NOT NULL THEN array_compact(array({', '.join(items)}, {everyone})) "
                  f"ELSE array({everyone}) END")


def tier_groups(naics: str = "naics") -> Column:
    """Array of (tier, parent, child) groups a code belongs to.

    A donor is at exact tier t of a recipient iff both are in a group with the
    same (t, parent) and, for t < 6, different ``child``.  Built as one SQL
    expression.
    """
    n = _name(naics)
    items = [f"named_struct('tier', 6, 'parent', {n}, 'child', '')"]
    items += [f"CASE WHEN length({n}) >= {t} THEN named_struct('tier', {t}, 'parent', substring({n}, 1, {t}), "
              f"'child', substring({n}, {t + 1}, 1)) END" for t in PARTIAL_TIERS]
    items.append(f"named_struct('tier', 0, 'parent', '', 'child', substring({n}, 1, 2))")
    return F.expr(f"CASE WHEN {n} IS NOT NULL THEN array_compact(array({', '.join(items)})) END")


def explode_groups(df: DataFrame, naics: str = "naics", prefix: str = "") -> DataFrame:
    """One row per tier group of each row's code (columns tier, parent, child)."""
    g = F.explode(tier_groups(naics)).alias("_g")
    out = df.select("*", g).select(
        *df.columns,
        F.col("_g.tier").alias(f"{prefix}tier"),
        F.col("_g.parent").alias(f"{prefix}parent"),
        F.col("_g.child").alias(f"{prefix}child"),
    )
    return out


def exact_tier_match(unit_child: str = "u_child", donor_child: str = "child",
                     tier: str = "tier") -> Column:
    """Join residue: same (tier, parent), and different next character below tier 6."""
    return (F.col(tier) == 6) | (F.col(unit_child) != F.col(donor_child))


def industry_tier_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """All (year, chemical, naics) x donor (year, chemical, naics) pairs with their tier.

    This is the full comparison table, meant as a report; the fills use
    ``prefix_keys`` / ``tier_groups`` and never materialise it.
    """
    keys = ["year", "chemical_id", "naics"]
    lk = left.select(*keys).where(F.col("naics").isNotNull() & F.col("chemical_id").isNotNull()
                                  & F.col("year").isNotNull()).distinct()
    rk = (right.select("year", "chemical_id", F.col("naics").alias("donor_naics"))
          .where(F.col("donor_naics").isNotNull() & F.col("chemical_id").isNotNull()
                 & F.col("year").isNotNull()).distinct())
    return (lk.join(rk, ["year", "chemical_id"])
            .select(*keys, "donor_naics", naics_tier("naics", "donor_naics").alias("tier")))


def closest_codes(industries: DataFrame, codes: DataFrame, least: int = 2, within: tuple[str, ...] = ()) -> DataFrame:
    """For each industry the code closest to it: its own, else one with the most leading characters in common.

    ``industries`` has ``naics``; ``codes`` has ``code`` and the columns ``within``, and is
    searched for each of their values on its own. At least ``least`` characters must agree;
    the shortest code wins, then the lowest. Industries without such a code are absent.
    Both sides meet on their leading characters, so this is an equi-join. Returns
    ``within``, ``naics``, ``code`` and ``shared`` (characters, 7 for the own code).
    """
    def keyed(df: DataFrame, code: str) -> DataFrame:
        starts = F.transform(F.sequence(F.lit(least), F.greatest(F.length(code), F.lit(least))),
                             lambda k: F.struct(k.alias("shared"), F.left(code, k).alias("start")))
        own = F.array(F.struct(F.lit(7).alias("shared"), F.col(code).alias("start")))
        return df.distinct().select("*", F.explode(F.concat(own, starts)).alias("_k")).select("*", "_k.*").drop("_k")

    met = keyed(industries.select("naics"), "naics").join(keyed(codes.select(*within, "code"), "code"), ["shared", "start"])
    best = F.struct(-F.col("shared"), F.length("code"), F.col("code"))
    return (met.groupBy(*within, "naics").agg(F.min_by(F.struct("code", "shared"), best).alias("_b"))
            .select(*within, "naics", "_b.*"))
