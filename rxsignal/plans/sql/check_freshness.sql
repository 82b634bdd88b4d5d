SELECT max(loaded_at) AS newest_loaded_at,
       epoch_us(TIMESTAMP '2026-07-03 12:00:00' - max(loaded_at)) / 3.6e9 AS age_hours,
       CASE WHEN max(loaded_at) IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-07-03 12:00:00' - max(loaded_at)) / 3.6e9 > 7 * 24 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-07-03 12:00:00' - max(loaded_at)) / 3.6e9 > 2 * 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM bronze_reports
