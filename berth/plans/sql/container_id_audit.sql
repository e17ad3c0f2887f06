, ids AS (SELECT container_no AS c, count(*) AS event_count FROM staged GROUP BY container_no),
letter AS (SELECT [10, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 34, 35, 36, 37, 38] AS v),
digits AS (
    SELECT c, event_count,
           CASE WHEN regexp_matches(c, '^[A-Z]{3}[UJZ][0-9]{7}$') THEN
               CAST((
                 (SELECT v FROM letter)[ascii(substr(c, 1, 1)) - 64] * 1
               + (SELECT v FROM letter)[ascii(substr(c, 2, 1)) - 64] * 2
               + (SELECT v FROM letter)[ascii(substr(c, 3, 1)) - 64] * 4
               + (SELECT v FROM letter)[ascii(substr(c, 4, 1)) - 64] * 8
               + CAST(substr(c, 5, 1) AS INTEGER) * 16 + CAST(substr(c, 6, 1) AS INTEGER) * 32
               + CAST(substr(c, 7, 1) AS INTEGER) * 64 + CAST(substr(c, 8, 1) AS INTEGER) * 128
               + CAST(substr(c, 9, 1) AS INTEGER) * 256 + CAST(substr(c, 10, 1) AS INTEGER) * 512
               ) % 11 % 10 AS INTEGER) END AS expected_digit
    FROM ids
)
SELECT c AS container_no, event_count, expected_digit,
       coalesce(expected_digit = try_cast(substr(c, 11, 1) AS INTEGER), FALSE) AS is_valid
FROM digits
