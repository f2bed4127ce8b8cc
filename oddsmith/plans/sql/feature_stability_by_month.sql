WITH binned AS MATERIALIZED (
    SELECT origin, row_id, feature, bin_no AS own FROM $binned_values WHERE model_name = 'credit'
), bins AS (
    SELECT feature, bin_no FROM model_bins WHERE model_name = 'credit'
), expected AS (
    SELECT feature, bin_no, greatest(count(*) FILTER (own = bin_no), 1) / count(*) AS e
    FROM binned JOIN bins USING (feature)
    WHERE origin = 'past'
    GROUP BY ALL
), actual AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(applied_at)))::DATE AS month_start, feature, bin_no,
           count(*) AS requests, count(*) - count(own) AS unbinned,
           greatest(count(*) FILTER (own = bin_no), 1) / count(*) AS a
    FROM binned JOIN bins USING (feature) JOIN $live_requests ON request_id = row_id
    WHERE origin = 'live'
    GROUP BY ALL
)
SELECT month_start, feature, requests, unbinned, sum((e - a) * ln(e / a)) AS psi
FROM actual JOIN expected USING (feature, bin_no)
GROUP BY ALL
