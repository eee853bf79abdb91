-- uses: published_lookup, current_lookup
SELECT postcode, CASE WHEN old.postcode IS NULL THEN 'added' WHEN new.postcode IS NULL THEN 'removed'
                      WHEN old.short_code IS DISTINCT FROM new.short_code THEN 'reassigned' END AS outcome,
       old.short_code AS old_code, new.short_code AS new_code
FROM published_lookup AS old FULL JOIN current_lookup AS new USING (postcode) WHERE outcome IS NOT NULL
