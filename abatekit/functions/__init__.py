"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from abatekit.functions.text import (
    blank_to_null, chemical_key, hyphenless_id, integer_text, is_sentinel_chemical,
)
from abatekit.functions.codes import (
    efficiency_band, keyed_uniform, normal_quantile, round_half_up, to_kilograms,
    OLD_ERA_LAST_YEAR, BANDS,
)

__all__ = [
    "blank_to_null", "chemical_key", "hyphenless_id", "integer_text", "is_sentinel_chemical",
    "efficiency_band", "keyed_uniform", "normal_quantile", "round_half_up", "to_kilograms",
    "OLD_ERA_LAST_YEAR", "BANDS",
]
