-- Typed service days: YYYYMMDD dates, integer exception types, repeats kept.
SELECT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS date,
       CAST(trim(exception_type) AS INTEGER) AS exception_type
FROM gtfs_calendar_dates
WHERE service_id IS NOT NULL AND date IS NOT NULL AND exception_type IS NOT NULL
