SELECT reject_reason, count(*) AS rejected_rows FROM rejected GROUP BY reject_reason
