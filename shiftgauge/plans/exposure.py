"""Sector exposure: employment-weighted measures and their first principal component."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, zeroifnull

from shiftgauge.functions.aggregates import correlation
from shiftgauge.operators.descriptive import histogram
from shiftgauge.operators.joins import require_unique, union_with_label
from shiftgauge.operators.ordering import at_least_median
from shiftgauge.operators.principal import Component, fit_component
from shiftgauge.operators.regression import fit_column_pairs, line_points
from shiftgauge.operators.taxonomy import weighted_rollup
from shiftgauge.plans.occupations import (
    assign_sectors,
    detailed_employment,
    compute_occupation_measures,
    unknown_codes,
)
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.settings import ANCHOR_MEASURE, MEASURES, Settings

EXPOSURE_TABLES = (
    "occupation_scores",
    "code_crosswalk",
    "occupation_employment",
    "sector_rules",
)

# Schema of a prebuilt CSV file that maps occupation codes to sectors.
MAPPING_SCHEMA = "OCC_CODE string, sectorName string"


def compute_sector_measures(
    scores: DataFrame,
    crosswalk: DataFrame,
    employment: DataFrame,
    rules: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute employment-weighted sector measures; `weight` is employment in scored occupations."""
    occupations = assign_sectors(employment, rules, settings)
    scored = occupations.join(
        compute_occupation_measures(scores, crosswalk), "occ_code"
    )
    return weighted_rollup(scored, "sector_name", MEASURES, "weight")


def fit_exposure(sectors: DataFrame) -> Component:
    """Fit the measures' first principal component, oriented so that higher means more exposed."""
    return fit_component(sectors, MEASURES, ANCHOR_MEASURE)


def with_exposure_index(sectors: DataFrame) -> DataFrame:
    """Add the exposure index as `pc1`, which is null for sectors with a missing measure."""
    sectors = checkpoint(sectors)
    return sectors.withColumn("pc1", fit_exposure(sectors).score())


def compare_measures(sectors: DataFrame) -> DataFrame:
    """Compute the correlation and linear fit for each pair of measures."""
    return fit_column_pairs(sectors, list(combinations(MEASURES, 2))).selectExpr(
        "x_name AS x_measure",
        "y_name AS y_measure",
        "n AS n_sectors",
        "r",
        "slope",
        "intercept",
        "x_min",
        "x_max",
    )


def bin_measures(sectors: DataFrame) -> DataFrame:
    """Count sectors in ten equal-width bins for each measure."""
    return histogram(sectors, MEASURES).toDF(
        "measure", "bin", "bin_low", "bin_high", "n_sectors"
    )


def load_sectors(run: Run) -> DataFrame:
    """Compute sector measures and weights from the run's input tables."""
    return compute_sector_measures(*run.read_all(*EXPOSURE_TABLES), run.settings)


def get_or_build_exposure(run: Run) -> DataFrame:
    """The exposure table that the run's `locations` name, or else one built and stored now."""
    if "exposure_index" in run.locations:
        return require_unique(
            run.read("exposure_index"), ["sector_name"], "the exposure table"
        )
    return run.store("exposure_index", with_exposure_index(load_sectors(run)))


def sector_measures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the employment-weighted mean of each of the five exposure measures per sector.

    An occupation contributes only to its non-null measures. `weight` is the sector's total
    employment in scored occupations.
    """
    return load_sectors(Run(spark, data_dir, **options))


def exposure_index(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Combine the five measures into one exposure score per sector, and export the table.

    `pc1` is their first principal component, with mean 0 and variance 1; it is null for sectors
    with a missing measure. Reports the explained variance ratio and codes without employment data.
    """
    run = Run(spark, data_dir, **options)
    scores, crosswalk, employment, rules = run.read_all(*EXPOSURE_TABLES)
    sectors, unmatched_codes = run.concurrently(
        lambda: checkpoint(
            compute_sector_measures(scores, crosswalk, employment, rules, run.settings)
        ),
        lambda: run.store(
            "reports/unknown_codes", unknown_codes(scores, crosswalk, employment)
        ),
    )
    component = fit_exposure(sectors)
    run.report(
        "exposure_index",
        variance_share=component.variance_share,
        unknown_codes=dict(unmatched_codes.groupBy("measure").count().collect()),
    )
    return run.export("exposure_index", sectors.withColumn("pc1", component.score()))


def exposure_from_mapping(
    spark: SparkSession, data_dir: str, mapping: str | None = None, **options
) -> DataFrame:
    """Build the exposure table from a ready list of codes and sectors, with no prefix or default.

    `mapping` is a CSV file with the columns of `MAPPING_SCHEMA`, or the export of `sector_mapping`.
    Without one, the exact rules of `sector_rules` serve. One row per sector, as in `exposure_index`
    and with its `n_codes`. The table is exported for the model jobs, and the scored occupations
    that the mapping leaves out are reported with their jobs.
    """
    run = Run(spark, data_dir, **options)
    sectors = (
        _read_mapping(run, mapping)
        .filter("occ_code != '' AND sector_name != ''")
        .distinct()
    )
    sectors = require_unique(checkpoint(sectors), ["occ_code"], "the mapping")
    scores, crosswalk, employment = run.read_all(*EXPOSURE_TABLES[:3])
    weights = (
        detailed_employment(employment)
        .groupBy("occ_code")
        .agg(F.sum("weight").alias("weight"))
    )
    scored = weights.join(compute_occupation_measures(scores, crosswalk), "occ_code")
    joined = checkpoint(scored.join(sectors, "occ_code", "left"))

    unmapped = joined.filter(isnull("sector_name")).select("occ_code", "weight")
    unmapped = run.export("reports/unmapped_occupations", unmapped)
    n_unmapped, unmapped_jobs = unmapped.agg(
        count("*"), zeroifnull(F.sum("weight"))
    ).first()
    run.report(
        "exposure_from_mapping", n_omitted=n_unmapped, omitted_jobs=unmapped_jobs
    )
    n_codes = count("*").alias("n_codes")
    sector_means = weighted_rollup(joined, "sector_name", MEASURES, "weight", n_codes)
    return run.export("exposure_index", with_exposure_index(sector_means))


def exposure_loadings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the principal component loadings of the exposure index.

    One row per measure, with the mean, standard deviation and loading that `Component.from_table`
    needs to score other sectors in the same way.
    """
    component = fit_exposure(load_sectors(Run(spark, data_dir, **options)))
    return component.to_table(spark).withColumnRenamed("n", "n_sectors")


def exposure_index_sensitivity(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run a leave-one-out analysis to check whether a single measure dominates the index.

    Uses only sectors with no missing measures. `r` is the correlation between the refitted and
    full indices, and `n_switched` counts the sectors that cross the median.
    """
    run = Run(spark, data_dir, **options)
    sectors = get_or_build_exposure(run).dropna(subset="pc1")
    sectors = sectors.withColumn("is_high", at_least_median(sectors, "pc1"))

    def refit_without(omitted: str) -> DataFrame:
        features = [measure for measure in MEASURES if measure != omitted]
        refitted = sectors.withColumn(
            "refit", fit_component(sectors, features, features[0]).score()
        )
        return refitted.agg(
            count("*").alias("n_sectors"),
            correlation("refit", "pc1").alias("r"),
            count_if(at_least_median(refitted, "refit") != col("is_high")).alias(
                "n_switched"
            ),
        )

    results = run.concurrently(
        *(partial(refit_without, measure) for measure in MEASURES)
    )
    return union_with_label(dict(zip(MEASURES, results)), "omitted_measure")


def measure_agreement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the five measures across sectors to assess whether a single index is justified.

    Returns one row per pair of measures, with Pearson's `r` and the fitted line. The lines are also
    stored as points for plotting.
    """
    run = Run(spark, data_dir, **options)
    fits = checkpoint(compare_measures(load_sectors(run)))
    run.store("measure_agreement_lines", line_points(fits, ["x_measure", "y_measure"]))
    return fits


def measure_histograms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count sectors in ten equal-width bins per measure to show skew and outliers.

    Empty bins appear with a count of 0, and only the last bin includes its upper edge.
    """
    return bin_measures(checkpoint(load_sectors(Run(spark, data_dir, **options))))


def _read_mapping(run: Run, path: str | None) -> DataFrame:
    """Read `occ_code` and `sector_name` from a CSV file, defaulting to the exact-match rules."""
    if path is None:
        entries = (
            run.read("sector_rules")
            .filter("is_exact")
            .select("code_pattern", "sector_name")
        )
    else:
        is_export = (
            "sector_name"
            in run.spark.read.csv(run.files.require(path), header=True).columns
        )
        schema = "occ_code string, sector_name string" if is_export else MAPPING_SCHEMA
        entries = run.read_text("mapping", path, schema, ",", multiline=True)
    return entries.toDF("occ_code", "sector_name")
