"""Reference SQL for the expected output of the imputation jobs that do not use random sampling."""

IMPUTE_BY_HOUSEHOLD_MODE = """
WITH p AS (
    SELECT participant_id, household_id,
           if(ethnic_group IS NULL AND earlier_imputation.value IS NOT NULL, earlier_imputation.method, NULL) AS method,
           CASE WHEN ethnic_group = 'White' THEN 'White' WHEN ethnic_group IS NOT NULL THEN 'Non-White'
                WHEN method IS NOT NULL THEN earlier_imputation.value END AS known
    FROM participants
),
counts AS (SELECT household_id, known, count(*) AS n FROM p WHERE known IS NOT NULL GROUP BY ALL),
modes AS (
    SELECT household_id, known AS commonest FROM counts
    QUALIFY count(*) OVER (PARTITION BY household_id ORDER BY n DESC) = 1
)
SELECT participant_id, coalesce(known, commonest) AS ethnicity_white,
       if(known IS NULL AND commonest IS NOT NULL, 'mode', method) AS imputation_method,
       (imputation_method IS NOT NULL)::INT AS is_imputed
FROM p LEFT JOIN modes USING (household_id)
"""

NEAREST_DONOR_POOLS = """
WITH cells AS (
    SELECT area_code, if(household_size > 5, 5, household_size) AS size_group, work_status, ethnic_group, count(*) AS n
    FROM participants GROUP BY ALL
),
nearest AS (
    SELECT r.area_code, r.size_group, r.work_status, d.ethnic_group, r.n AS recipients, d.n,
           if(d.n IS NULL, NULL, (r.size_group IS DISTINCT FROM d.size_group)::INT
                                 + (r.work_status IS DISTINCT FROM d.work_status)::INT) AS distance
    FROM (FROM cells WHERE ethnic_group IS NULL) r
    LEFT JOIN (FROM cells WHERE ethnic_group IS NOT NULL) d ON r.area_code IS NOT DISTINCT FROM d.area_code
    QUALIFY rank() OVER (PARTITION BY r.area_code, r.size_group, r.work_status ORDER BY distance) = 1
),
pools AS (
    SELECT area_code, size_group, work_status, ethnic_group, distance, recipients, coalesce(sum(n), 0)::BIGINT AS donors
    FROM nearest GROUP BY ALL
)
SELECT *,
       recipients * donors / nullif(sum(donors) OVER (PARTITION BY area_code, size_group, work_status), 0) AS expected
FROM pools
"""
