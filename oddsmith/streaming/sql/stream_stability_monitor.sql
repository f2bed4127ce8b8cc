WITH scores AS MATERIALIZED $scores,
expected AS (
    SELECT band_low, greatest(count(*) FILTER (score BETWEEN band_low AND band_low + 29), 1) / count(*) AS e
    FROM scores, $credit_bands
    WHERE origin = 'past'
    GROUP BY band_low
), actual AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(applied_at)))::DATE AS week_start, band_low,
           count(*) AS requests, count(*) - count(score) AS unscored,
           greatest(count(*) FILTER (score BETWEEN band_low AND band_low + 29), 1) / count(*) AS a
    FROM scores JOIN $live_requests ON request_id = row_id, $credit_bands
    WHERE origin = 'live'
    GROUP BY ALL
)
SELECT week_start, requests, unscored, sum((e - a) * ln(e / a)) AS psi
FROM actual JOIN expected USING (band_low)
GROUP BY ALL
