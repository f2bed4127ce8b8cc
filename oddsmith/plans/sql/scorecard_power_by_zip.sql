WITH counts AS (
    SELECT zip_code, score, sum(1 - is_bad) AS g, sum(is_bad) AS b, sum(g) OVER lower AS cum_g,
           sum(b) OVER lower AS cum_b,
           nullif(sum(g) OVER own, 0) AS all_g, nullif(sum(b) OVER own, 0) AS all_b
    FROM $scores JOIN loan_book ON loan_id = row_id
    WHERE origin = 'loan' AND is_bad IS NOT NULL AND score IS NOT NULL AND zip_code IS NOT NULL
    GROUP BY zip_code, score
    WINDOW own AS (PARTITION BY zip_code), lower AS (PARTITION BY zip_code ORDER BY score)
)
SELECT zip_code, sum(g)::BIGINT AS good, sum(b)::BIGINT AS bad, sum(score * (g + b)) / sum(g + b) AS mean_score,
       sum(b * (all_g - cum_g + g / 2)) / max(all_g * all_b) AS auc, max(cum_b / all_b - cum_g / all_g) AS ks
FROM counts
GROUP BY zip_code
