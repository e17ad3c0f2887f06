, per AS (SELECT container_no, count(*) AS n FROM versions GROUP BY container_no),
nxt AS (SELECT *, lead(valid_from) OVER (PARTITION BY container_no ORDER BY valid_from) AS nf FROM versions)
SELECT (SELECT count(*) FROM per WHERE n > 1) AS keys_with_history,
       (SELECT count(*) FROM (SELECT container_no FROM versions WHERE valid_to IS NULL GROUP BY container_no HAVING count(*) > 1))
           AS keys_with_several_current,
       count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS nonpositive_intervals,
       count(*) FILTER (WHERE nf IS NOT NULL AND valid_to IS DISTINCT FROM nf) AS gaps_or_overlaps
FROM nxt
