SELECT file_name, min(file_time) AS file_time, count(*) AS n_lines,
  count(*) FILTER (WHERE blank) AS n_blank,
  count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS n_valid,
  count(*) FILTER (WHERE NOT blank AND reason IS NOT NULL) AS n_invalid,
  min(event_timestamp) FILTER (WHERE NOT blank AND reason IS NULL) AS min_event_timestamp,
  max(event_timestamp) FILTER (WHERE NOT blank AND reason IS NULL) AS max_event_timestamp
FROM {{parsed_lines}} GROUP BY file_name
