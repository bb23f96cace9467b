WITH days AS (
    SELECT 'load_day' AS series, loaded_at::DATE AS day FROM payer_claims
    UNION SELECT 'service_date', service_date FROM payer_claims
)
SELECT a.series, a.day AS gap_starts_after, b.day AS gap_ends_before,
       (b.day - a.day)::INT AS days_between, days_between - 1 AS missing_days
FROM days a
ASOF JOIN days b ON a.series = b.series AND a.day < b.day
WHERE b.day - a.day > 1
