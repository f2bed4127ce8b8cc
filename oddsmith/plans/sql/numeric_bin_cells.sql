WITH RECURSIVE numbers AS MATERIALIZED (
    SELECT feature, is_bad, x FROM $loan_values WHERE is_measure AND is_bad IS NOT NULL AND x IS NOT NULL
), tails AS (
    SELECT feature, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.95) AS p95, count(DISTINCT x) >= 30 AS trimmed
    FROM numbers
    GROUP BY feature
), grids AS (
    SELECT feature, coalesce(max(x) FILTER (x < p05), min(x)) AS lo,
           (coalesce(min(x) FILTER (x > p95 AND trimmed), max(x)) - lo) / 100 AS width
    FROM numbers JOIN tails USING (feature)
    GROUP BY feature
), slots AS MATERIALIZED (
    SELECT feature, slot, lo + slot * width AS edge, sum(1 - is_bad) AS good, sum(is_bad) AS bad,
           sum(count(*)) OVER (PARTITION BY feature ORDER BY slot) AS so_far
    FROM (
        SELECT *, 1 + len([i FOR i IN range(1, 100) IF lo + i * width < x]) AS slot
        FROM numbers JOIN grids USING (feature)
    )
    GROUP BY feature, slot, lo, width
), closings AS (
    SELECT feature, 0 AS cell_no, 0::BIGINT AS slot, NULL::DOUBLE AS edge, 0::HUGEINT AS so_far FROM grids
    UNION ALL
    SELECT c.feature, cell_no + 1, min(s.slot), min(s.edge), min(s.so_far)
    FROM closings AS c JOIN slots AS s ON s.feature = c.feature AND s.so_far > c.so_far + 20
    GROUP BY c.feature, cell_no
), cells AS (
    SELECT feature, cell_no + 1 AS cell_no, edge AS cell_low, lead(edge) OVER upward AS cell_up,
           slot AS after, coalesce(lead(slot) OVER upward, 100) AS through
    FROM (SELECT * FROM closings QUALIFY cell_no = 0 OR cell_no < max(cell_no) OVER (PARTITION BY feature))
    WINDOW upward AS (PARTITION BY feature ORDER BY slot)
)
SELECT feature, cell_no, cell_low, cell_up, sum(good)::BIGINT AS good, sum(bad)::BIGINT AS bad
FROM cells JOIN slots USING (feature)
WHERE slot > after AND slot <= through
GROUP BY ALL
