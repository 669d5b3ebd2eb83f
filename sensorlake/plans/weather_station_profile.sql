-- Readings, provinces and altitudes per station; spellings that differ in case or accents count as one province.
WITH records AS (
{{ingest_weather}}
)
SELECT indicativo, count(*) AS readings,
       coalesce(list_sort(list(DISTINCT provincia) FILTER (WHERE provincia IS NOT NULL)), []) AS provinces,
       count(DISTINCT upper(strip_accents(provincia))) AS province_count,
       coalesce(list_sort(list(DISTINCT altitud) FILTER (WHERE altitud IS NOT NULL)), []) AS altitudes
FROM records GROUP BY indicativo
