"""Impute missing values in the participant register, with one job per imputation method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.answers import EMPLOYED_STATUSES, binary_ethnic_group
from panelwright.functions.draws import DEFAULT_SEED
from panelwright.functions.recode import regroup
from panelwright.functions.rowwise import clip_upper
from panelwright.operators.donors import Similarity, donor_pools
from panelwright.operators.imputation import (
    Target,
    impute_by_distribution,
    impute_by_mode,
    impute_date_from_donors,
    impute_from_donors,
    imputed_values,
)
from panelwright.operators.validation import Range
from panelwright.plans.study import LARGE_HOUSEHOLD
from panelwright.scratch import materialise
from panelwright.sources.tables import Tables
from panelwright.sources.warehouse import Warehouse

_SIZE_CHECKS = {
    "types": {"size_group": "int"},
    "bounds": {"size_group": Range(1, LARGE_HOUSEHOLD)},
}

# Ethnic composition varies widely by area, so donors must be in the same area as the recipient.
ETHNICITY_DONORS = Similarity(
    {"area_code": 5000, "size_group": 1, "work_status": 1},
    max_distance=4999,
    **_SIZE_CHECKS
)
BIRTH_DATE_DONORS = Similarity(
    {"region_code": 1, "size_group": 1, "work_group": 1}, **_SIZE_CHECKS
)


def with_donor_profile(participants_df: DataFrame) -> DataFrame:
    """Add the grouped household size and work status columns used for donor matching."""
    return participants_df.withColumns(
        {
            "size_group": clip_upper("household_size", LARGE_HOUSEHOLD),
            "work_group": regroup("work_status", {"Employed": EMPLOYED_STATUSES}),
        }
    )


def impute_by_household_mode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing ethnicity from a previous run, falling back to the household mode, and save the imputed values."""
    target = Target("ethnicity_white", "imputation_method", "participant_id")
    previous_imputation = F.col("earlier_imputation")
    reported_df = Tables(spark, data_dir)["participants"].withColumn(
        target.column, binary_ethnic_group("ethnic_group")
    )
    imputed_df = impute_by_mode(
        target.fill(
            reported_df, previous_imputation["value"], previous_imputation["method"]
        ),
        target,
        ["household_id"],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    columns = (
        "participant_id",
        target.column,
        target.method,
        target.is_imputed.alias("is_imputed"),
    )
    saved_df = warehouse.overwrite("participant_ethnicity", imputed_df.select(*columns))
    warehouse.overwrite("imputed_ethnicity", imputed_values(saved_df, [target]))
    return saved_df


def impute_sex_by_distribution(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly impute missing sex using the share of female participants in the same region and broad ethnic group."""
    target = Target("sex", "method", "participant_id", seed=seed)
    participants_df = Tables(spark, data_dir)["participants"].withColumn(
        "ethnicity_white", binary_ethnic_group("ethnic_group")
    )
    imputed_df = impute_by_distribution(
        participants_df,
        target,
        ["region_code", "ethnicity_white"],
        "Female",
        "Male",
        share="female_share",
    )
    return imputed_df.select(
        "participant_id", "female_share", "sex", target.is_imputed.alias("is_imputed")
    )


def nearest_donor_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the donor pool for each participant profile with a missing ethnic group, without imputing."""
    pools_df = donor_pools(
        with_donor_profile(Tables(spark, data_dir)["participants"]),
        "ethnic_group",
        ETHNICITY_DONORS,
    )
    return pools_df.select(
        *ETHNICITY_DONORS.columns,
        "ethnic_group",
        "distance",
        "recipients",
        "donors",
        "expected"
    )


def impute_by_nearest_donors(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute missing ethnic groups from nearest-neighbour donors, and report profiles that have no donors."""
    target = Target("ethnic_group", "method", "participant_id", seed=seed)
    participants_df = with_donor_profile(Tables(spark, data_dir)["participants"])
    pools_df = materialise(
        donor_pools(participants_df, target.column, ETHNICITY_DONORS)
    )
    imputed_df = impute_from_donors(
        participants_df, target, ETHNICITY_DONORS, pools=pools_df
    )
    flagged_df = imputed_df.select(
        "participant_id", target.column, target.is_imputed.alias("is_imputed")
    )
    unmatched_df = pools_df.where(F.col("donors") == 0).select(
        *ETHNICITY_DONORS.columns, "recipients"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite("report_profiles_without_donors", unmatched_df)
    return warehouse.overwrite(
        "participant_ethnic_groups", flagged_df, expected_rows=participants_df.count()
    )


def impute_birth_dates(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing birth dates using the birth years and months of nearest-neighbour donors."""
    target = Target("date_of_birth", "method", "participant_id", seed=seed)
    imputed_df = impute_date_from_donors(
        with_donor_profile(Tables(spark, data_dir)["participants"]),
        target,
        BIRTH_DATE_DONORS,
    )
    pool_size = F.when(F.col("date_of_birth").isNull(), 0).otherwise(F.col("pool_size"))
    return imputed_df.select(
        "participant_id",
        "date_of_birth",
        target.is_imputed.alias("is_imputed"),
        pool_size.alias("pool_size"),
    )
