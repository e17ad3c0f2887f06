SELECT event_type, count(*) AS events, count(DISTINCT CAST(event_ts AS DATE)) AS event_days FROM fact GROUP BY event_type
