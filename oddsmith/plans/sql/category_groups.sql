WITH RECURSIVE levels AS MATERIALIZED (
    SELECT *, row_number() OVER walk AS step, sum(good) OVER walk AS cum_good, sum(bad) OVER walk AS cum_bad
    FROM $loan_levels
    WHERE level IS NOT NULL
    WINDOW walk AS (PARTITION BY feature ORDER BY bad / (good + bad), level)
), closings AS (
    SELECT DISTINCT feature, 0 AS closed, 0::BIGINT AS step, 0::HUGEINT AS cum_good, 0::HUGEINT AS cum_bad FROM levels
    UNION ALL
    SELECT c.feature, closed + 1, min(l.step), min(l.cum_good), min(l.cum_bad)
    FROM closings AS c
    JOIN levels AS l ON l.feature = c.feature AND l.cum_good > c.cum_good + 20 AND l.cum_bad > c.cum_bad + 20
    GROUP BY c.feature, closed
), starts AS (
    SELECT * FROM closings QUALIFY closed = 0 OR closed < max(closed) OVER (PARTITION BY feature)
)
SELECT l.feature, level, closed + 1 AS group_no,
       (sum(good) OVER own)::BIGINT AS group_good, (sum(bad) OVER own)::BIGINT AS group_bad
FROM levels AS l ASOF JOIN starts AS s ON l.feature = s.feature AND l.step > s.step
WINDOW own AS (PARTITION BY l.feature, closed)
