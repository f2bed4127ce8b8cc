WITH loans AS (
    SELECT is_bad, if(score >= 900, 899, score) AS score FROM $scores WHERE origin = 'loan' AND is_bad IS NOT NULL
), tests AS (
    SELECT range::INT AS band_low, is_bad, score >= 300 AND score < range + 50 AS so_far,
           so_far AND score >= range AS inside
    FROM loans, range(300, 900, 50)
)
SELECT band_low, count(*) FILTER (inside AND is_bad = 0) AS good, count(*) FILTER (inside AND is_bad = 1) AS bad,
       100 * (good + bad) / count(*) AS row_pct, 100 * bad / nullif(good + bad, 0) AS bad_pct,
       count(*) FILTER (so_far AND is_bad = 1) / nullif(sum(is_bad), 0)
           - count(*) FILTER (so_far AND is_bad = 0) / nullif(sum(1 - is_bad), 0) AS ks
FROM tests
GROUP BY band_low
