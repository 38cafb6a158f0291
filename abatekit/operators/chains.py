"""Method chains: recoding across eras, method names and adjacent-method edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abatekit.functions.lookup import attach_lookup, bounded_rows, literal_map_sql, smallest_by_key
from abatekit.functions.text import quote_name


# Key and value columns of each lookup in the method crosswalk.
LOOKUPS = {"old_to_new": ("old_code", "new_code"), "new_name": ("new_code", "new_name"),
           "old_name": ("old_code", "old_name")}


@dataclass(frozen=True)
class Crosswalk:
    """Lookups of the method crosswalk as SQL text that gives a map.

    A crosswalk of a checked size is inlined as constant maps. A larger one is joined:
    ``attached`` then adds each row's own entries as a map column, which the same SQL
    text names. Several rows for one code resolve to the smallest target by code point.
    """
    old_to_new_sql: str
    new_name_sql: str
    old_name_sql: str
    joined: DataFrame | None = None

    @classmethod
    def of(cls, crosswalk: DataFrame) -> "Crosswalk":
        rows = bounded_rows(crosswalk.select("old_code", "new_code", "new_name", "old_name"))
        if rows is None:
            return cls(*(f"_{name}" for name in LOOKUPS), joined=crosswalk)
        return cls(*(literal_map_sql(smallest_by_key(rows, *columns)) for columns in LOOKUPS.values()))

    def attached(self, df: DataFrame, **chains: str) -> DataFrame:
        """``df`` ready for lookups: ``chains`` names the chain column that each lookup reads."""
        if self.joined is not None:
            for name, chain in chains.items():
                df = attach_lookup(df, chain, self.joined, *LOOKUPS[name], f"_{name}")
        return df

    @property
    def old_to_new(self) -> Column:
        return F.expr(self.old_to_new_sql)

    @property
    def new_name(self) -> Column:
        return F.expr(self.new_name_sql)

    @property
    def old_name(self) -> Column:
        return F.expr(self.old_name_sql)


def _sql(chain) -> str:
    return quote_name(chain) if isinstance(chain, str) else chain


def map_codes_sql(chain: str, mapping_sql: str) -> str:
    """Map every code, dropping those without an entry; keeps order and repeats."""
    return f"array_compact(transform({chain}, c -> ({mapping_sql})[c]))"


def recode_old_chain_sql(chain: str, cw: Crosswalk) -> str:
    return map_codes_sql(f"array_distinct({chain})", cw.old_to_new_sql)


def recode_straggler_sql(chain: str, cw: Crosswalk) -> str:
    m, first = cw.old_to_new_sql, f"get({chain}, 0)"
    return (f"(CASE WHEN size({chain}) = 1 AND coalesce(map_contains_key({m}, {first}), false) "
            f"THEN array(({m})[{first}]) ELSE {chain} END)")


def recode_old_chain(chain, cw: Crosswalk) -> Column:
    """Old-era chain to new codes: repeated old codes once, unknown codes dropped.

    Repeated *new* codes stay (two old codes can map to one new code).
    """
    return F.expr(recode_old_chain_sql(_sql(chain), cw))


def recode_straggler(chain, cw: Crosswalk) -> Column:
    """New-era chain that is one retired old code becomes its new code; else unchanged."""
    return F.expr(recode_straggler_sql(_sql(chain), cw))


def chain_names(chain, names_sql: str) -> Column:
    """Names of the chain's codes in order, skipping codes without a name."""
    return F.expr(map_codes_sql(_sql(chain), names_sql))


def chain_text(chain) -> Column:
    """Chain rendered as text, codes joined by ' + ' (empty string for an empty chain)."""
    return F.array_join(F.col(chain) if isinstance(chain, str) else chain, " + ")


def chain_edges(units: DataFrame, chain: str = "old_chain") -> DataFrame:
    """Distinct (first_method, second_method) pairs of adjacent codes in any chain.

    Self-loops and codes unknown to the crosswalk are kept; one-code chains add nothing.
    """
    chains = units.where(F.size(chain) > 1).select(F.col(chain).alias("c"))
    pairs = chains.select(F.explode(F.arrays_zip(
        F.slice("c", 1, F.size("c") - 1).alias("first_method"),
        F.slice("c", 2, F.size("c") - 1).alias("second_method"),
    )).alias("p"))
    return pairs.select("p.first_method", "p.second_method").distinct()
