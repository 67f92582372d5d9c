"""Reference SQL for the design weight jobs."""

from panelwright.plans.geography_sql import (
    ENRICH_SAMPLE_GEOGRAPHY,
    HOUSEHOLD_POPULATIONS,
    SAMPLE_AGE,
)

_EFFECTIVE_SIZE = """coalesce(count(*) OVER batch
    / (1 + pow(stddev_samp(raw_weight) OVER batch / nullif(avg(raw_weight) OVER batch, 0), 2)), 0)"""
_BATCH_WINDOW = "WINDOW batch AS (PARTITION BY area_code, sample_age)"
_SCALED_WEIGHT = (
    "unscaled * population / nullif(sum(unscaled) OVER (PARTITION BY area_code), 0)"
)

_SWAB_WEIGHTS = f"""(
    WITH aged AS (
        SELECT *, {SAMPLE_AGE} AS sample_age FROM household_samples
        LEFT JOIN (SELECT DISTINCT area_code, households_in_area AS population FROM ({HOUSEHOLD_POPULATIONS}))
        USING (area_code)
    ),
    raw AS (
        SELECT *, CASE WHEN sample_age = 'new' THEN population / count(*) OVER batch
                       WHEN NOT isnan(previous_swab_weight) THEN previous_swab_weight END AS raw_weight
        FROM aged {_BATCH_WINDOW}
    )
    SELECT * EXCLUDE (unscaled), {_SCALED_WEIGHT} AS swab_weight
    FROM (SELECT *, raw_weight * {_EFFECTIVE_SIZE} AS unscaled FROM raw {_BATCH_WINDOW})
)"""

SWAB_DESIGN_WEIGHTS = f"SELECT household_id, area_code, sample_age, raw_weight, swab_weight FROM {_SWAB_WEIGHTS}"

TRANCHE_FACTORS = """
WITH counted AS (
    SELECT household_id, if(tranche IS NULL, 'No', 'Yes') AS eligible,
           count(*) OVER (PARTITION BY area_code, tranche IS NULL) AS stratum_households,
           if(tranche = max(tranche) OVER (), count(*) OVER (PARTITION BY area_code, tranche), NULL) AS k
    FROM household_samples
)
SELECT * EXCLUDE (k), stratum_households / k AS tranche_factor, 100 * (stratum_households - k) / k AS remaining_percent
FROM counted
"""

ANTIBODY_DESIGN_WEIGHTS = f"""
WITH joined AS (
    SELECT * EXCLUDE (raw_weight), (bool_or(remaining_percent > 0) OVER ()) IS TRUE AS migration
    FROM {_SWAB_WEIGHTS} JOIN ({TRANCHE_FACTORS}) USING (household_id)
),
raw AS (
    SELECT *, CASE WHEN sample_age = 'new' THEN swab_weight
                   WHEN migration AND tranche = max(tranche) OVER () THEN swab_weight * tranche_factor
                   WHEN NOT isnan(previous_antibody_weight) THEN previous_antibody_weight END AS raw_weight
    FROM joined
)
SELECT household_id, area_code, swab_weight, migration, raw_weight, {_SCALED_WEIGHT} AS antibody_weight
FROM (SELECT *, raw_weight * if(migration, {_EFFECTIVE_SIZE}, 1) AS unscaled FROM raw {_BATCH_WINDOW})
"""

CHECK_DESIGN_WEIGHTS = f"""
WITH weights AS (
    FROM ({ANTIBODY_DESIGN_WEIGHTS}) JOIN (SELECT household_id, country FROM ({ENRICH_SAMPLE_GEOGRAPHY}))
    USING (household_id)
),
placed AS ({HOUSEHOLD_POPULATIONS}),
checks(check_name, scope, observed, expected) AS (
    SELECT 'swab_sum', area_code, coalesce(sum(swab_weight), 0),
           (SELECT count(*) FROM placed p WHERE p.area_code = w.area_code)
    FROM weights w WHERE area_code IS NOT NULL GROUP BY area_code
    UNION ALL
    SELECT 'antibody_sum', country, coalesce(sum(antibody_weight), 0),
           (SELECT count(*) FROM placed p WHERE p.country = w.country)
    FROM weights w WHERE country IS NOT NULL GROUP BY country
    UNION ALL SELECT 'negative_weights', 'all', count(*), 0 FROM weights WHERE least(swab_weight, antibody_weight) < 0
    UNION ALL SELECT 'null_weights', 'all', count(*), 0 FROM weights WHERE swab_weight + antibody_weight IS NULL
)
SELECT *, round(observed) = expected AS passed FROM checks
"""
