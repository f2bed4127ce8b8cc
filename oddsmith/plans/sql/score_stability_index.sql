WITH counts AS (
    SELECT band_low,
           greatest(count(*) FILTER (origin = 'past' AND score BETWEEN band_low AND band_low + 29), 1) AS expected_rows,
           greatest(count(*) FILTER (origin = 'live' AND score BETWEEN band_low AND band_low + 29), 1) AS actual_rows,
           expected_rows / count(*) FILTER (origin = 'past') AS e, actual_rows / count(*) FILTER (origin = 'live') AS a
    FROM $scores, $credit_bands
    GROUP BY band_low
)
SELECT band_low, expected_rows, actual_rows, (e - a) * ln(e / a) AS psi_part, sum(psi_part) OVER () AS psi FROM counts
