"""Regulatory flags and reporting restrictions joined onto units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abatekit.functions.text import chemical_key

# New-era energy-recovery codes that a chemical's energy rule can forbid.
ENERGY_RESTRICTED = ("U01", "U02", "U03")
# Solvent recovery, forbidden by a chemical's solvent rule.
SOLVENT_RESTRICTED = ("H20",)

HAP_LIST = "caa_hap"
RCRA_PREFIX = "rcra_"
INVENTORY_LIST = "inventory"


def regulated_chemicals(lists: DataFrame) -> DataFrame:
    """Per inventory chemical: on the air-pollutant list (hap) and on a hazardous-waste list (rcra)."""
    per_number = (lists.groupBy("tracking_number").agg(
        F.bool_or(F.col("list_tag") == HAP_LIST).alias("hap"),
        F.bool_or(F.col("list_tag").startswith(RCRA_PREFIX)).alias("rcra")))
    inventory = (lists.where((F.col("list_tag") == INVENTORY_LIST) & F.col("chemical_id").isNotNull())
                 .select("tracking_number", chemical_key("chemical_id").alias("chemical_id")))
    return (inventory.join(per_number, "tracking_number", "left")
            .groupBy("chemical_id")
            .agg(F.coalesce(F.bool_or("hap"), F.lit(False)).alias("hap"),
                 F.coalesce(F.bool_or("rcra"), F.lit(False)).alias("rcra")))


def restriction_table(catalog: DataFrame) -> DataFrame:
    """Catalog rules as (chemical_id, code) pairs that may not be reported."""
    c = catalog.select(chemical_key("chemical_id").alias("chemical_id"), "energy_allowed",
                       "solvent_allowed")
    energy = (c.where(F.col("energy_allowed") == F.lit(False))
              .select("chemical_id", F.explode(F.array(*[F.lit(x) for x in ENERGY_RESTRICTED])).alias("code")))
    solvent = (c.where(F.col("solvent_allowed") == F.lit(False))
               .select("chemical_id", F.explode(F.array(*[F.lit(x) for x in SOLVENT_RESTRICTED])).alias("code")))
    return energy.unionByName(solvent).distinct()


def with_slot_code(units: DataFrame) -> DataFrame:
    """Energy and recycling units with their single new-era code."""
    return (units.where(F.col("activity") != "Treatment")
            .withColumn("code", F.element_at("new_chain", 1)))


def restricted_units(units: DataFrame, catalog: DataFrame) -> DataFrame:
    """Energy-recovery and solvent-recovery units the chemical's rules forbid."""
    return (with_slot_code(units).join(restriction_table(catalog), ["chemical_id", "code"], "left_semi")
            .select("report_id", "activity", "slot", "code"))


def allowed_slot_units(units: DataFrame, catalog: DataFrame) -> DataFrame:
    """Energy and recycling units minus the restricted ones."""
    return with_slot_code(units).join(restriction_table(catalog), ["chemical_id", "code"], "left_anti")
