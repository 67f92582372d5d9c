"""Reference SQL for the expected output of the geography jobs."""

from panelwright.plans.common_sql import alphanumeric

_ALPHANUMERIC_POSTCODE = alphanumeric("postcode")
_CLEANED_POSTCODE = f"if(length({_ALPHANUMERIC_POSTCODE}) BETWEEN 3 AND 7, rpad(left({_ALPHANUMERIC_POSTCODE}, -3), 4, ' ') || right({_ALPHANUMERIC_POSTCODE}, 3), NULL)"
_POSTCODE_LOOKUP = f"(SELECT DISTINCT ON (cleaned) *, {_CLEANED_POSTCODE} AS cleaned FROM postcode_areas ORDER BY postcode)"

HOUSEHOLD_POPULATIONS = f"""
SELECT address_id, cleaned AS postcode, area_code, country,
       count(*) OVER (PARTITION BY area_code) AS households_in_area,
       count(*) OVER (PARTITION BY country) AS households_in_country
FROM (SELECT address_id, {_CLEANED_POSTCODE} AS cleaned FROM addresses) LEFT JOIN {_POSTCODE_LOOKUP} USING (cleaned)
"""

SAMPLE_AGE = """if(sample_date = max(sample_date) OVER () AND batch_number = max(batch_number) OVER (),
    'new', 'previous')"""

ENRICH_SAMPLE_GEOGRAPHY = f"""
SELECT household_id, cleaned AS postcode, replace(cleaned[:4], ' ', '') AS outward_postcode,
       coalesce(h.area_code, d.area_code, 'N/A') AS area_code, if(h.area_code = d.area_code, 1, NULL) AS area_matched,
       rural_urban,
       CASE region_code[1] WHEN 'E' THEN 'England' WHEN 'W' THEN 'Wales' WHEN 'S' THEN 'Scotland'
            WHEN 'N' THEN 'Northern Ireland' END AS country,
       if(sample_type IN ('AB', 'AB-Trial'), 1, 0) AS address_based, {SAMPLE_AGE} AS sample_age
FROM (SELECT *, {_CLEANED_POSTCODE} AS cleaned FROM household_samples) h LEFT JOIN {_POSTCODE_LOOKUP} d USING (cleaned)
"""

REFRESH_SAMPLE_AREAS = f"""
SELECT household_id, h.area_code AS previous_area_code, coalesce(d.area_code, h.area_code) AS area_code,
       d.area_code IS NOT NULL AND d.area_code IS DISTINCT FROM h.area_code AS area_changed
FROM (SELECT *, {_CLEANED_POSTCODE} AS cleaned FROM household_samples) h LEFT JOIN {_POSTCODE_LOOKUP} d USING (cleaned)
"""
