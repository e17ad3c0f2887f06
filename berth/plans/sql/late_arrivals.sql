SELECT count(*) FILTER (WHERE CAST(event_ts AS DATE) <
           try_cast(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE))
           AS late_events,
       count(*) AS total_events
FROM staged
