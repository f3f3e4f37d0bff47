-- Distinct service days, trimmed ids, exception type default 1.
SELECT DISTINCT trim(service_id) AS service_id, CAST(strptime(trim(date), '%Y%m%d') AS DATE) AS date,
       COALESCE(CASE WHEN regexp_full_match(trim(exception_type), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trunc(CAST(trim(exception_type) AS DOUBLE)) AS INTEGER) END, 1) AS exception_type
FROM gtfs_calendar_dates
WHERE service_id IS NOT NULL AND date IS NOT NULL
