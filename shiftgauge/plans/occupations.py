"""Occupation sector mapping, exposure scores on current codes, and code crosswalk analysis."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from shiftgauge.functions.aggregates import mean, weighted_mean
from shiftgauge.functions.arithmetic import count_present
from shiftgauge.functions.parsing import finite, whole_number
from shiftgauge.operators.components import connected_components
from shiftgauge.operators.descriptive import weighted_moments
from shiftgauge.operators.joins import skew_join, find_missing_keys
from shiftgauge.operators.ordering import median_split, with_position
from shiftgauge.operators.principal import fit_component
from shiftgauge.operators.taxonomy import (
    classify_by_rules,
    code_prefix,
    prefix_rollup,
    recode,
)
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.settings import ANCHOR_MEASURE, MEASURES, Settings

CODE_LENGTH = 7
CODE_LEVELS = {"major": 2, "minor": 4, "broad": 5}

# Measures published on the old code system, and the one published on subcodes of current codes.
OLD_CODED_MEASURES = ("ability", "task_share")
SUBDIVIDED_MEASURE = "rating"

# NAICS code for cross-industry totals.
ALL_INDUSTRIES = "000000"


def detailed_employment(
    employment: DataFrame, job_count: Column | None = None
) -> DataFrame:
    """Select cross-industry rows for detailed occupations, with job count as `weight` if parseable.

    Pass `job_count` for tables that do not store the count as a string.
    """
    is_detailed_total = (col("o_group") == "detailed") & (
        col("naics") == ALL_INDUSTRIES
    )
    weight = (whole_number(col("tot_emp")) if job_count is None else job_count).alias(
        "weight"
    )
    return employment.filter(is_detailed_total & isnotnull("occ_code")).select(
        "occ_code", "occ_title", weight
    )


def assign_sectors(
    employment: DataFrame,
    rules: DataFrame,
    settings: Settings,
    job_count: Column | None = None,
) -> DataFrame:
    """Return each occupation with its title, total `weight`, sector and matching rule."""
    occupations = (
        detailed_employment(employment, job_count)
        .groupBy("occ_code")
        .agg(F.min("occ_title").alias("occ_title"), F.sum("weight").alias("weight"))
    )
    return classify_by_rules(
        occupations, rules, "occ_code", "sector_name", settings.default_sector
    )


def map_sectors(
    employment: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Build the published occupation-to-sector mapping."""
    return assign_sectors(employment, rules, settings).drop("weight", "is_exact")


def recode_scores(scores: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Average `score` by measure and code, then map to current codes. `n` is the score count."""
    measure = col("measure")
    code = col("occ_code")
    score = finite(col("score"))
    parent = when(
        measure == SUBDIVIDED_MEASURE, code_prefix(code, CODE_LENGTH)
    ).otherwise(code)
    mean_scores = (
        scores.filter(measure.isin(*MEASURES) & isnotnull(code))
        .groupBy("measure", parent.alias("occ_code"))
        .agg(mean(score).alias("score"), count(score).cast("double").alias("n"))
    )
    return recode(
        mean_scores,
        crosswalk,
        "occ_code",
        "n",
        applies=measure.isin(*OLD_CODED_MEASURES),
    )


def compute_occupation_measures(scores: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Pivot the five measures by current code. Code splits copy scores and merges average them."""
    score, n = col("score"), col("n")
    agg_exprs = [
        weighted_mean(when(col("measure") == m, score), n).alias(m) for m in MEASURES
    ]
    return recode_scores(scores, crosswalk).groupBy("occ_code").agg(*agg_exprs)


def unknown_codes(
    scores: DataFrame, crosswalk: DataFrame, employment: DataFrame
) -> DataFrame:
    """Return the current codes missing from the employment table, by measure."""
    known_codes = detailed_employment(employment)
    return find_missing_keys(
        recode_scores(scores, crosswalk), known_codes, "occ_code", by=["measure"]
    )


def sector_mapping(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Map each occupation to a sector using the most specific matching rule.

    Returns one row per code. `code_pattern` is the matched rule, or null for the default sector.
    Exports the mapping as CSV, along with a report of code counts per sector.
    """
    run = Run(spark, data_dir, **options)
    tables = run.read_all("occupation_employment", "sector_rules")
    mapping = run.export("sector_mapping", map_sectors(*tables, run.settings))
    counts = mapping.groupBy("sector_name").agg(count("*").alias("n_codes"))
    counts = run.export(
        "reports/codes_per_sector", counts, [desc("n_codes"), "sector_name"]
    )
    n_codes, n_sectors = counts.agg(zeroifnull(F.sum("n_codes")), count("*")).first()
    run.report("sector_mapping", n_codes=n_codes, n_sectors=n_sectors)
    return mapping


def sector_code_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count each sector's codes by match type: exact, prefix or default.

    Returns one row per sector, ranked by occupation count. A high default count suggests that more
    rules are needed.
    """
    run = Run(spark, data_dir, **options)
    mapping = assign_sectors(
        *run.read_all("occupation_employment", "sector_rules"), run.settings
    )
    counts = checkpoint(
        mapping.groupBy("sector_name").agg(
            count("*").alias("n_codes"),
            count_if("is_exact").alias("n_exact"),
            count_if(~col("is_exact")).alias("n_prefix"),
            count_if(isnull("is_exact")).alias("n_default"),
        )
    )
    totals = counts.selectExpr(
        "sum(n_codes) AS total_codes", "count(*) AS total_sectors"
    ).first()
    with_sort_key = counts.withColumn("order", -col("n_codes"))
    ranked = with_position(with_sort_key, ["order", "sector_name"], "size_rank").drop(
        "order"
    )
    return ranked.withColumns(
        {name: lit(n).cast("long") for name, n in totals.asDict().items()}
    )


def occupation_measures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the five exposure scores for each current occupation code.

    Two sources use old codes and are mapped through the crosswalk. One uses subcodes and is
    averaged by parent code. A measure is null where its source has no score.
    """
    return load_measures(Run(spark, data_dir, **options))


def code_coverage_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find scored codes that cannot be mapped to a sector because they have no employment row.

    Returns one row per measure and current code. Useful for detecting mistyped and retired codes.
    """
    run = Run(spark, data_dir, **options)
    return unknown_codes(
        *run.read_all("occupation_scores", "code_crosswalk", "occupation_employment")
    )


def code_hierarchy_rollup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Roll up exposure scores to each level of the occupation code hierarchy.

    Returns one row per level, prefix and measure, with the unweighted mean across its occupations.
    """
    measures = load_measures(Run(spark, data_dir, **options))
    well_formed = measures.filter(length("occ_code") == CODE_LENGTH)
    rollup = prefix_rollup(well_formed, "occ_code", CODE_LEVELS, MEASURES)
    return rollup.withColumnsRenamed({"n": "n_codes", "mean": "mean_score"})


def weighted_measure_moments(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute employment-weighted means, covariances and correlations of the exposure measures.

    Returns one row per pair of measures, including self-pairs. The weighting makes the statistics
    representative of jobs rather than occupations.
    """
    run = Run(spark, data_dir, **options)
    employment = detailed_employment(run.read("occupation_employment")).filter(
        "weight > 0"
    )
    totals = employment.groupBy("occ_code").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    occupations = checkpoint(
        totals.join(load_measures(run), "occ_code").drop("occ_code")
    )
    pairs = list(combinations_with_replacement(MEASURES, 2))
    return weighted_moments(occupations, pairs, "weight", frequency="rows").selectExpr(
        "x_name AS x_measure",
        "y_name AS y_measure",
        "n AS n_rows",
        "total_weight",
        "mean_x",
        "mean_y",
        "covariance",
        "r",
    )


def occupation_exposure_index(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Build the composite exposure index at the occupation level instead of the sector level.

    `pc1` requires all five measures. `half` is `high` at or above the median and `low` otherwise,
    including for unscored codes.
    """
    measures = checkpoint(load_measures(Run(spark, data_dir, **options)))
    pc1 = fit_component(measures, MEASURES, ANCHOR_MEASURE).score()
    scored = measures.select(
        "occ_code", count_present(MEASURES).alias("n_measures"), pc1.alias("pc1")
    )
    return scored.withColumn("half", median_split(scored, "pc1"))


def crosswalk_families(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group old and new codes into families, the connected components of the crosswalk.

    Splits and merges link codes together, so only whole families are comparable over time. Returns
    one row per linked code. Each family is identified by its minimum old code.
    """
    crosswalk = Run(spark, data_dir, **options).read("code_crosswalk").dropna()
    edges = crosswalk.selectExpr(
        "concat('old', old_code) AS a", "concat('new', new_code) AS b"
    )
    codes = connected_components(edges).selectExpr(
        "left(node, 3) AS code_system", "substring(node, 4) AS occ_code", "component"
    )
    is_old = col("code_system") == "old"
    families = codes.groupBy("component").agg(
        F.min(when(is_old, col("occ_code"))).alias("family"),
        count_if(is_old).alias("n_old"),
        count_if(~is_old).alias("n_new"),
        count("*").alias("n_codes"),
    )
    labelled = skew_join(codes, checkpoint(families), "component", "n_codes")
    return labelled.drop("component", "n_codes")


def load_measures(run: Run) -> DataFrame:
    """Read the run's inputs and compute the five measures for each occupation."""
    return compute_occupation_measures(
        *run.read_all("occupation_scores", "code_crosswalk")
    )
