"""Text clean-up and identifier normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chemical ids that stand for mixtures or withheld identities, not a substance.
SENTINEL_CHEMICALS = ("MIXTURE", "TRD SECRT")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null_sql(name: str) -> str:
    """SQL text of ``blank_to_null`` for a named column."""
    q = quote_name(name)
    return f"(CASE WHEN trim({q}) = '' OR {q} = 'NA' THEN NULL ELSE {q} END)"


def blank_to_null(c) -> Column:
    """'NA', empty and all-blank text become null; anything else is kept as written."""
    if isinstance(c, str):
        return F.expr(blank_to_null_sql(c))
    return F.when((F.trim(c) == "") | (c == "NA"), F.lit(None).cast("string")).otherwise(c)


def chemical_key(c) -> Column:
    """All-digit registry numbers lose their leading zeros; other ids stay as they are."""
    c = _c(c)
    return F.when(c.rlike("^[0-9]+$"), F.regexp_replace(c, "^0+(?=[0-9])", "")).otherwise(c)


def hyphenless_id(c) -> Column:
    """Hyphenated registry numbers ('1234-56-7') in the form of `chemical_key`."""
    return chemical_key(F.regexp_replace(_c(c), "-", ""))


def integer_text(c) -> Column:
    """Numbers stored as text ('123.0', '00123') rendered as integer text ('123')."""
    c = _c(c)
    stripped = F.regexp_replace(F.regexp_replace(c, r"\.0*$", ""), "^0+(?=[0-9])", "")
    return F.when(c.rlike(r"^[0-9]+(\.0*)?$"), stripped).otherwise(c)


def chemical_key_sql(value: str) -> str:
    """SQL text of ``chemical_key`` for an expression given as SQL text."""
    v = f"({value})"
    return f"(CASE WHEN {v} RLIKE '^[0-9]+$' THEN regexp_replace({v}, '^0+(?=[0-9])', '') ELSE {v} END)"


def integer_text_sql(value: str) -> str:
    """SQL text of ``integer_text`` for an expression given as SQL text."""
    v = f"({value})"
    stripped = f"regexp_replace(regexp_replace({v}, '\\\\.0*$', ''), '^0+(?=[0-9])', '')"
    return f"(CASE WHEN {v} RLIKE '^[0-9]+(\\\\.0*)?$' THEN {stripped} ELSE {v} END)"


def is_sentinel_chemical(c) -> Column:
    return F.coalesce(_c(c).isin(*SENTINEL_CHEMICALS), F.lit(False))
