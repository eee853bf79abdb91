-- uses: people_shared
SELECT layer AS source_layer, metric, stat_year, right_code AS parl25, weighted_avg(amount, overlap_pop) AS amount,
       sum(overlap_pop) AS covered_pop, sum(overlap_pop) / max(seat_pop) AS covered_share
FROM (SELECT DISTINCT * FROM area_statistics WHERE metric_kind = 'rate' AND amount IS NOT NULL)
JOIN (
    SELECT *, sum(overlap_pop) OVER (PARTITION BY left_layer, right_code) AS seat_pop
    FROM people_shared WHERE right_layer = 'PARL25' AND right_code IS NOT NULL
) ON left_layer = layer AND left_code = area_code
GROUP BY layer, metric, stat_year, right_code
