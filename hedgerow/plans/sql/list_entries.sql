-- The entry that counts for each list and name.
SELECT * FROM seat_lookups QUALIFY entry_id = max(entry_id) OVER (PARTITION BY list_name, seat_name)
