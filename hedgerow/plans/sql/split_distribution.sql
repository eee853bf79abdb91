-- uses: partners_per_area
SELECT *, round_even(cons_2010 / nullif(sum(cons_2010) OVER (), 0) * 100, 0)::INT || '%' AS cons_2010_pct,
       round_even(cons_2025 / nullif(sum(cons_2025) OVER (), 0) * 100, 0)::INT || '%' AS cons_2025_pct
FROM (
    SELECT partner_count AS partners, count(*) FILTER (layer = 'PARL10') AS cons_2010,
           count(*) FILTER (layer = 'PARL25') AS cons_2025
    FROM partners_per_area GROUP BY partner_count
)
QUALIFY partners > 0
