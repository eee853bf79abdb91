SELECT lsoa AS lsoa11, CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS pop
FROM (SELECT lsoa, trim(replace(pop, ',', ''), ' ') AS digits FROM small_area_population)
