"""Stage G and the establishment sample, bound to the inventory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abatekit.operators import costs, sampling
from abatekit.operators.units import manufacturing
from abatekit.plans.inputs import Inputs, materialize
from abatekit.plans.stages import DEFAULT_SEED, imputed_table, waste_flows

COST_YEAR = 2004
SHARE_YEAR = 1994


def onsite_share(spark: SparkSession, root: str, year: int = COST_YEAR) -> DataFrame:
    """Percentage of managed mass handled on site per industry and activity."""
    return costs.onsite_share(Inputs(spark, root).release_reports, year)


def share_without_abatement(spark: SparkSession, root: str, year: int = SHARE_YEAR) -> DataFrame:
    """Per manufacturing industry, the share of facilities without on-site abatement."""
    return sampling.share_without_abatement(Inputs(spark, root).release_reports, year)


def frame_counts(spark: SparkSession, root: str) -> DataFrame:
    """Establishments with 20 or more employees per selected manufacturing industry."""
    return sampling.frame_counts(Inputs(spark, root).industry_census)


def industry_size_moments(spark: SparkSession, root: str) -> DataFrame:
    """Establishment count and shipment mean and SD per manufacturing industry."""
    return sampling.industry_size_moments(Inputs(spark, root).industry_census)


def nearest_industry_share(spark: SparkSession, root: str) -> DataFrame:
    """Each selected industry's share without abatement, borrowed from the nearest codes if needed."""
    return sampling.nearest_industry_share(frame_counts(spark, root), share_without_abatement(spark, root))


def survey_cost_shares(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned survey totals in 2020 USD with activity and medium shares."""
    return costs.survey_cost_shares(Inputs(spark, root).cost_surveys)


def cost_cells(spark: SparkSession, root: str) -> DataFrame:
    """Activity-by-medium cost cells of each surveyed industry."""
    return costs.cost_cells(survey_cost_shares(spark, root))


def disaggregate_industry(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simulated establishments with lognormal shipments and size scores."""
    return sampling.disaggregate_industry(industry_size_moments(spark, root), seed)


def establishment_sample(spark: SparkSession, root: str, n: int = sampling.SAMPLE_SIZE,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """The seeded weighted establishment sample that feeds cost estimation."""
    industries = nearest_industry_share(spark, root).where("p_industry IS NOT NULL")
    frame = sampling.industry_frame(frame_counts(spark, root), industry_size_moments(spark, root))
    establishments = sampling.disaggregate_industry(frame.join(industries.select("naics"), "naics", "left_semi"), seed)
    return sampling.sample_two_stage(establishments, industries, n=n, seed=seed)


def sample_two_stage(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two-stage draws with replacement (industry, then establishment by size score)."""
    return establishment_sample(spark, root, seed=seed)


def sample_rollup(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per industry of the sample: draws, shipment total and distinct establishments."""
    return sampling.sample_rollup(establishment_sample(spark, root, seed=seed))


def _members(spark: SparkSession, root: str, seed: int) -> DataFrame:
    return costs.rollup_descendants(survey_cost_shares(spark, root), establishment_sample(spark, root, seed=seed))


def rollup_descendants(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled establishments attached to survey industries (exact, descendants, all)."""
    return _members(spark, root, seed)


def thin_by_probability(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Establishments kept per cost cell with probability activity x medium x size score."""
    return costs.thin_by_probability(_members(spark, root, seed), cost_cells(spark, root))


def ancestor_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Cost cells of reporting and sampled industries that the survey lacks, filled from the closest code."""
    industries = frame_counts(spark, root).select("naics").unionByName(
        onsite_share(spark, root).select("naics").where(manufacturing())).distinct()
    return costs.ancestor_fallback(industries, cost_cells(spark, root))


def flow_profile(spark: SparkSession, root: str, year: int = COST_YEAR, seed: int = DEFAULT_SEED,
                 flows: DataFrame | None = None) -> DataFrame:
    """Lognormal profile of per-facility median waste feeds per industry, activity and medium."""
    f = flows if flows is not None else waste_flows(spark, root, seed=seed)
    return costs.flow_profile(f, year)


def cost_cell_profiles(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                       flows: DataFrame | None = None) -> DataFrame:
    """Cost cells joined to the flow profile and the on-site share."""
    return costs.cost_cell_profiles(flow_profile(spark, root, seed=seed, flows=flows),
                                    onsite_share(spark, root), cost_cells(spark, root))


def _allocated(spark: SparkSession, root: str, seed: int, flows: DataFrame | None, members: DataFrame) -> DataFrame:
    kept = costs.thin_by_probability(members, cost_cells(spark, root))
    profile = materialize(flow_profile(spark, root, seed=seed, flows=flows))
    return costs.allocate_shipments(kept, costs.profile_cells(profile, onsite_share(spark, root), members))


def allocate_shipments(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                       flows: DataFrame | None = None) -> DataFrame:
    """Each kept establishment's shipments split over its surviving cost cells."""
    return _allocated(spark, root, seed, flows, materialize(_members(spark, root, seed)))


def abatement_costs(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                    flows: DataFrame | None = None) -> DataFrame:
    """Stage G: operating and capital abatement cost per kilogram with a 95% interval."""
    members = materialize(_members(spark, root, seed))
    allocated = _allocated(spark, root, seed, flows, members)
    return costs.abatement_costs(allocated, survey_cost_shares(spark, root), members)
