-- Every cell of the postcode table as text.
SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM postcode_points)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
