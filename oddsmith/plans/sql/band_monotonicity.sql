WITH counts AS (
    SELECT band_low, count(*) FILTER (origin = 'past' AND is_bad = 1 AND score BETWEEN band_low AND band_low + 29)
               AS bad,
           lead(bad) OVER (ORDER BY band_low) > bad AS discordant
    FROM $scores, $credit_bands
    GROUP BY band_low
)
SELECT *, sum(1 - 2 * discordant::INT) OVER () / 55 AS tau FROM counts
