SELECT issue, count(*) AS cycles FROM quarantine GROUP BY issue
