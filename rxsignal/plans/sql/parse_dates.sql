SELECT event_date AS event_date_text, report_date AS report_date_text, received_date AS received_date_text,
       CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_date, CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END AS report_date, CASE WHEN regexp_full_match(received_date, '[0-9]{8}') THEN CAST(try_strptime(received_date, '%Y%m%d') AS DATE) END AS received_date,
       CAST(date_diff('day', CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END) AS INTEGER) AS days_to_event
FROM (SELECT DISTINCT event_date, report_date, received_date FROM bronze_reports)
