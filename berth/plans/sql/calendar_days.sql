SELECT * FROM calendar
UNION ALL
SELECT -1, DATE '1900-01-01', 1, 'Unknown', FALSE, 1, 1, 'Unknown', '1900-01', 1, 1900
