"""Small dimension tables turned into literal map expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup table larger than this is joined instead of inlined.
MAX_INLINE_ENTRIES = 10_000


def bounded_rows(df: DataFrame, limit: int | None = None) -> list | None:
    """Rows of a table that has at most ``limit``; None for a larger one, which must be joined."""
    limit = MAX_INLINE_ENTRIES if limit is None else limit
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map_sql(pairs: dict) -> str:
    """SQL text of a constant ``map<string,string>`` (folded to one literal by Catalyst)."""
    if not pairs:
        return "CAST(map() AS map<string,string>)"
    keys = ", ".join(_sql_text(k) for k in sorted(pairs))
    values = ", ".join(_sql_text(pairs[k]) for k in sorted(pairs))
    return f"map_from_arrays(array({keys}), array({values}))"


def literal_map(pairs: dict) -> Column:
    """A constant ``map<string,string>`` built from one SQL literal (one call, folded by Catalyst)."""
    return F.expr(literal_map_sql(pairs))


def smallest_by_key(rows: list, key: str, value: str) -> dict:
    """key -> smallest value (by code point) over rows where both are set."""
    out: dict = {}
    for r in rows:
        k, v = r[key], r[value]
        if k is None or v is None:
            continue
        if k not in out or v < out[k]:
            out[k] = v
    return out


def attach_lookup(df: DataFrame, codes: str, table: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``df`` with a map column ``name`` that holds the entries of ``table`` for the row's own codes.

    ``codes`` is an array column. Its distinct arrays are exploded, meet the table in an
    equi-join, and come back as one small map each, so neither the table's size nor a
    frequent array matters. Several values of one key resolve to the smallest; arrays
    without any entry get null.
    """
    entries = (table.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
               .where("_key IS NOT NULL AND _value IS NOT NULL").groupBy("_key").agg(F.min("_value").alias("_value")))
    arrays = df.select(F.col(codes).alias("_codes")).where("_codes IS NOT NULL").distinct()
    maps = (arrays.select("_codes", F.explode(F.array_distinct("_codes")).alias("_key")).join(entries, "_key")
            .groupBy("_codes").agg(F.map_from_entries(F.collect_list(F.struct("_key", "_value"))).alias(name)))
    return df.join(maps, F.col(codes) == F.col("_codes"), "left").drop("_codes")
