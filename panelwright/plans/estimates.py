"""Population estimation: projected totals, calibrated and non-response weights, and weighted rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.ages import (
    ANTIBODY_AGE_BANDS,
    DAYS_PER_YEAR,
    age_band_number,
    age_on,
)
from panelwright.functions.columns import columns_matching
from panelwright.functions.dates import elapsed, month_start
from panelwright.functions.recode import recode
from panelwright.functions.rowwise import clip_upper
from panelwright.operators.dedupe import keep_first
from panelwright.operators.joins import join_lookup, semi_join
from panelwright.operators.regression import predict_probability, fit_logistic
from panelwright.operators.weighting import Margin, rake
from panelwright.plans.design_weights import households_by_place, weigh_for_swabs
from panelwright.plans.laboratory import results_of
from panelwright.plans.study import LARGE_HOUSEHOLD
from panelwright.scratch import materialise
from panelwright.sources.tables import Tables

SEXES = {"m": "Male", "f": "Female"}

# Each projection vintage is a mid-year estimate.
PROJECTION_MONTH = 6

CALIBRATION_DAY = date(2022, 3, 1)
RAKING_PASSES = 20

PROPENSITY_DAY = date(2023, 1, 1)
PROPENSITY_FEATURES = ("age", "size_group", "is_female")


def unpivot_projections(projections: DataFrame, vintage: str) -> DataFrame:
    """Unpivot one vintage's columns ``m0`` to ``f90`` into rows of area, region, ``sex``, ``age`` and ``people``."""
    map_entries = ", ".join(
        f"'{name}', {name}" for name in columns_matching(projections, r"^[mf]\d+$")
    )
    unpivoted = projections.where(F.col("vintage") == vintage).select(
        "area_code",
        "region_code",
        F.explode(F.expr(f"map({map_entries})")).alias("cell", "people"),
    )
    parsed_cols = {
        "sex": F.substring("cell", 1, 1),
        "age": F.substr(F.col("cell"), F.lit(2)).cast("int"),
    }
    return unpivoted.withColumns(parsed_cols).drop("cell")


def interpolate_projections(projections: DataFrame, month: int) -> DataFrame:
    """Linearly interpolate a month's ``population`` between the previous and current vintages."""
    month_offset = (month - PROJECTION_MONTH) % 12
    join_keys = ["area_code", "sex", "age"]
    previous = unpivot_projections(projections, "previous").select(
        *join_keys, F.col("people").alias("people_before")
    )
    interpolated = (
        float(12 - month_offset) * F.col("people_before")
        + float(month_offset) * F.col("people")
    ) / 12
    joined = join_lookup(
        unpivot_projections(projections, "current"), previous, join_keys
    )
    return joined.select(*join_keys, "region_code", interpolated.alias("population"))


def population_margins(projections: DataFrame) -> tuple[Margin, Margin]:
    """Return the current vintage's marginal totals for in-scope ages, by sex and age group and by region."""
    group_cols = {"sex": recode("sex", SEXES), "age_group": age_band_number("age")}
    population = (
        unpivot_projections(projections, "current")
        .withColumns(group_cols)
        .dropna(subset="age_group")
    )

    def build_margin(*keys: str) -> Margin:
        return Margin(
            keys, population.groupBy(*keys).agg(F.sum("people").alias("target"))
        )

    return build_margin("sex", "age_group"), build_margin("region_code")


def calibrate(
    participants: DataFrame,
    household_samples: DataFrame,
    projections: DataFrame,
    passes: int,
) -> DataFrame:
    """Compute a raked ``weight`` for each participant covered by the population margins.

    ``start_weight`` is the household's previous swab weight if it is positive and finite, otherwise 1.
    """
    by_sex_age, by_region = population_margins(projections)
    age_group = age_band_number(age_on("date_of_birth", F.lit(CALIBRATION_DAY)))
    with_age_group = participants.withColumn("age_group", age_group).dropna(
        subset="age_group"
    )
    eligible = semi_join(
        with_age_group.where(F.col("sex").isin(*SEXES.values())),
        by_region.targets,
        "region_code",
    )

    design_weight = F.col("previous_swab_weight")
    valid = household_samples.where(
        (design_weight > 0) & (design_weight < float("inf"))
    )
    weighted = join_lookup(
        eligible,
        valid.select("household_id", design_weight.alias("start_weight")),
        "household_id",
    )
    return rake(
        weighted.fillna({"start_weight": 1.0}),
        "start_weight",
        [by_sex_age, by_region],
        passes=passes,
        name="weight",
    )


def swab_tests(responses: DataFrame, lab_results: DataFrame) -> DataFrame:
    """Return one row per barcode with a conclusive result, joined to its first response by ``row_id``.

    A barcode is positive if any of its tests is positive.
    """
    result = F.col("swab_result")
    conclusive_results = results_of(lab_results, "swab").where(
        result.isin("Positive", "Negative")
    )
    outcomes = conclusive_results.groupBy("barcode").agg(
        F.bool_or(result == "Positive").alias("is_positive")
    )
    samples = responses.select(
        F.col("swab_barcode").alias("barcode"),
        "row_id",
        "household_id",
        "visit_datetime",
    )
    return keep_first(samples.dropna(subset="barcode"), ["barcode"], ["row_id"]).join(
        outcomes, "barcode"
    )


def fit_response_propensity(responses: DataFrame, participants: DataFrame) -> DataFrame:
    """Estimate each invited participant's web form completion probability and inverse propensity weight."""
    features = participants.where(F.col("sex").isin(*SEXES.values())).select(
        "participant_id",
        (elapsed("date_of_birth", F.lit(PROPENSITY_DAY)) / DAYS_PER_YEAR).alias("age"),
        clip_upper("household_size", LARGE_HOUSEHOLD).alias("size_group"),
        (F.col("sex") == "Female").cast("int").alias("is_female"),
    )
    status = F.col("completion_status")
    outcomes = (
        responses.where(status.isNotNull())
        .groupBy("participant_id")
        .agg(
            F.count("*").alias("invitations"),
            F.count_if(status == "Completed").alias("completions"),
        )
    )
    training_data = materialise(outcomes.join(features.dropna(), "participant_id"))
    coefficients = fit_logistic(
        training_data,
        PROPENSITY_FEATURES,
        trials="invitations",
        successes="completions",
    )
    fitted = training_data.withColumn(
        "propensity", predict_probability(PROPENSITY_FEATURES, coefficients)
    )
    return fitted.withColumn(
        "response_weight", F.try_divide(F.lit(1.0), "propensity")
    ).drop(*PROPENSITY_FEATURES)


def population_totals(spark: SparkSession, data_dir: str, month: int = 3) -> DataFrame:
    """Return a month's projected population by area, sex and age, with the swab and antibody age groups."""
    return interpolate_projections(
        Tables(spark, data_dir)["population_projections"], month
    ).withColumns(
        {
            "swab_age_group": age_band_number("age"),
            "antibody_age_group": age_band_number("age", ANTIBODY_AGE_BANDS),
        }
    )


def calibrate_weights(
    spark: SparkSession, data_dir: str, passes: int = RAKING_PASSES
) -> DataFrame:
    """Calibrate participant weights to the projected population totals by raking."""
    tables = Tables(spark, data_dir)
    calibrated = calibrate(
        tables["participants"],
        tables["household_samples"],
        tables["population_projections"],
        passes,
    )
    return calibrated.select("participant_id", "start_weight", "weight")


def weighted_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the design-weighted swab positivity rate per region and month, the study's primary estimate."""
    tables = Tables(spark, data_dir)
    weight = F.col("swab_weight")
    is_positive = F.col("is_positive")
    households = weigh_for_swabs(
        tables["household_samples"], households_by_place(tables)
    ).where(weight > 0)
    tests = swab_tests(tables.responses, tables["lab_results"]).dropna(
        subset="visit_datetime"
    )
    weighted = join_lookup(
        tests,
        households.select("household_id", "region_code", weight),
        "household_id",
        how="inner",
    )
    return weighted.groupBy(
        "region_code", month_start("visit_datetime").alias("visit_month")
    ).agg(
        F.count("*").alias("tests"),
        F.count_if(is_positive).alias("positives"),
        (F.sum(weight * is_positive.cast("int")) / F.sum(weight)).alias(
            "weighted_rate"
        ),
    )


def response_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive non-response weights from a logistic regression of form completion on age, household size and sex."""
    tables = Tables(spark, data_dir)
    return fit_response_propensity(tables.responses, tables["participants"])
