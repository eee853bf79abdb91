-- uses: coded_seats
WITH counts AS (
    SELECT count(*) AS rows_total, count(*) FILTER (nation = 'England') AS rows_england,
           count(*) FILTER (nation = 'Scotland') AS rows_scotland, count(*) FILTER (nation = 'Wales') AS rows_wales,
           count(*) FILTER (nation = 'Northern Ireland') AS rows_ni, count(*) - count(gss_code) AS gss_filled,
           count(*) - count(DISTINCT COLUMNS('^(name|.*_code)$')) AS 'unique_\1',
           count(*) FILTER (nation NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')) AS enum_nation,
           count(*) FILTER (con_type NOT IN ('borough', 'county')) AS enum_con_type
    FROM coded_seats
)
SELECT rule, observed,
       CASE rule WHEN 'rows_total' THEN 650 WHEN 'rows_england' THEN 543 WHEN 'rows_scotland' THEN 57
                 WHEN 'rows_wales' THEN 32 WHEN 'rows_ni' THEN 18 ELSE 0 END::BIGINT AS expected,
       observed = expected AS passed
FROM counts UNPIVOT (observed FOR rule IN (COLUMNS(*)))
