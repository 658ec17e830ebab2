"""Report entry points. Each reads from either a data directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rxlake.claims.profiles import sum_per_drug
from rxlake.layers import Source, open_layers
from rxlake.models.features import AMOUNT_COLUMNS, SHARE_COLUMNS
from rxlake.reports import drugs, peers, prescribers, prescribing, spending, vaccines
from rxlake.reports.misclassification import find_misclassified_drugs
from rxlake.reports.suppression import estimate_suppressed
from rxlake.schemas import CLAIM_AMOUNTS, CLAIM_KEY
from rxlake.sources.scratch import materialize


def top_brand_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the profiles of the top 20 prescribers by brand cost in the feature year.

    A quick sanity check after a load: implausible costs and unflagged vaccines show up here first.
    """
    layers = open_layers(spark, source)
    return prescribers.top_spenders(
        layers.profiles(years=[layers.settings.feature_year])
    )


def prescribers_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count prescribers per year, and how many are new, leave or change state.

    Turnover limits any model: leavers are all labelled 0 and new prescribers cannot be scored.
    """
    return prescribers.yearly_turnover(open_layers(spark, source).profiles("state"))


def new_top_entrants(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescribers in a year's top brand cost decile who were not in it the previous year.

    These are the prescribers missed by ranking on the previous year's spending.
    """
    profiles = open_layers(spark, source).stored_profiles("specialty", "brand_cost")
    return prescribers.top_entrants(profiles)


def specialty_peer_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each prescriber's brand cost and share with peers in the same specialty and year.

    A cost that is an outlier in dentistry may be typical in oncology.
    """
    profiles = open_layers(spark, source).stored_profiles(
        "specialty", "total_claims", "brand_claims", "brand_cost", "brand_claim_share"
    )
    return prescribers.peer_ranks(profiles)


def brand_mix_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly dashboard totals and brand shares by state and specialty.

    ``breakdown`` gives each row's grouping level, distinguishing subtotals from missing values.
    """
    profiles = open_layers(spark, source).profiles(
        "specialty", "state", "total_claims", "total_cost", "brand_claims", "brand_cost"
    )
    return spending.brand_mix(profiles)


def spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how concentrated each year's brand cost is among prescribers.

    The higher the concentration, the more spending a short review list can cover.
    """
    return spending.concentration(open_layers(spark, source).profiles("brand_cost"))


def spend_decile_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count year-over-year prescriber transitions between brand cost deciles.

    Decile 10 has the highest spending; 0 means the prescriber has no profile that year.
    """
    return spending.decile_transitions(
        open_layers(spark, source).stored_profiles("brand_cost")
    )


def brand_cost_persistence(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate brand cost between each pair of years to show how fast a ranking goes stale."""
    return spending.compute_cost_correlations(
        open_layers(spark, source).stored_profiles("brand_cost")
    )


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure year-over-year drift in the distribution of each model feature.

    As a rule of thumb, retrain the models when ``stability_index`` exceeds 0.25.
    """
    return spending.compute_feature_drift(
        open_layers(spark, source).stored_profiles(*AMOUNT_COLUMNS, *SHARE_COLUMNS)
    )


def vaccine_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much vaccines would add to yearly brand cost, and the top prescriber's share.

    These figures justify excluding vaccines from brand cost.
    """
    return vaccines.vaccine_summary(open_layers(spark, source).claims())


def vaccine_heavy_prescribers(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely signers of standing orders, and how far they drop when vaccines are excluded.

    A pharmacy chain may bill all of its vaccinations under one such prescriber's NPI.
    """
    return vaccines.find_vaccine_heavy_prescribers(open_layers(spark, source).claims())


def vaccine_cost_swings(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescribers whose total cost rose or fell sharply, mainly because of vaccines.

    Total cost is a model feature and still includes vaccines, so a change in vaccination policy
    shifts these profiles without any change in prescribing behaviour.
    """
    return vaccines.find_vaccine_cost_swings(open_layers(spark, source).claims())


def drug_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each drug as generic, vaccine or brand, and report its volume."""
    return drugs.classify_drugs(open_layers(spark, source).claims())


def drug_spend_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report each drug's yearly cost and reach, and whether volume or price drove the change."""
    return drugs.spend_trend(open_layers(spark, source).claims())


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of cost per claim by ingredient and year.

    Generics are reported separately. Values are observed prices from a quantile sketch, with a
    rank error of at most 0.1%.
    """
    return open_layers(spark, source).summarise_claims(drugs.price_quantiles)


def approx_drug_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct prescribers per ingredient, by year and overall (``period`` 'all')."""
    return open_layers(spark, source).summarise_claims(drugs.prescriber_reach)


def drug_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group the salts, forms and misspellings of an ingredient by their shared brand names.

    Returns one row per generic name. Each family is identified by the first of its names.
    """
    return drugs.group_drug_families(open_layers(spark, source).claims())


def misclassified_drug_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find drugs that look like branded generics, biosimilars or vaccines despite their names.

    Each row includes the evidence, its benchmark and the affected spending.
    """
    return find_misclassified_drugs(open_layers(spark, source).claims())


def generic_substitution_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each prescriber's yearly savings from substituting generics where available."""
    claims = open_layers(spark, source).stored_claims(*CLAIM_KEY, *CLAIM_AMOUNTS)
    return prescribing.substitution_savings(claims)


def outreach_list(spark: SparkSession, source: Source) -> DataFrame:
    """List the three highest-cost brand drugs to discuss with each top spender in the label year."""
    layers = open_layers(spark, source)
    totals = materialize(sum_per_drug(layers.claims([layers.settings.label_year])))
    return prescribing.outreach_topics(totals).drop("year")


def drug_cost_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescribers whose cost per claim for a drug exceeds three times the prescriber median.

    Drugs with fewer than five prescribers in the year are excluded.
    """
    return prescribing.cost_outliers(
        materialize(sum_per_drug(open_layers(spark, source).claims()))
    )


def brand_cost_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each prescriber's change in brand cost by started, dropped and continued drugs."""
    layers = open_layers(spark, source)
    return prescribing.cost_bridge(
        layers.claims(layers.settings.years), *layers.settings.years
    )


def prescriber_cost_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each prescriber's cost index for the label year, adjusted for drug mix.

    An index of 1.2 means the same drugs cost 20% more per claim than for a typical prescriber.
    """
    layers = open_layers(spark, source)
    return prescribing.cost_index(layers.claims([layers.settings.label_year]))


def suppressed_spend_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each prescriber's claims and cost in suppressed rows (fewer than 11 claims).

    Shows how much the profiles understate spending. The bias is largest for small practices.
    """
    return estimate_suppressed(open_layers(spark, source).claims())


def similar_prescribers(spark: SparkSession, source: Source) -> DataFrame:
    """Find five peers with a similar ingredient mix for each prescriber in the label year.

    A peer who treats the same conditions with fewer brands is the best argument for generics.
    """
    layers = open_layers(spark, source)
    years = [layers.settings.label_year]
    return peers.find_similar_prescribers(
        layers.stored_claims(*CLAIM_KEY, *CLAIM_AMOUNTS, years=years)
    )
