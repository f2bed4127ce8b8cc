-- A row's mid-rank among all rows, less that in its own class, counts the rows of the other class below it.
WITH latest AS (
    SELECT app_id, bureau, max_by(p_bad, report_id) AS p_bad FROM bureau_reports WHERE NOT isnan(p_bad) GROUP BY ALL
), estimates AS (
    SELECT bureau, app_id, is_bad, unnest(['bought', 'card']) AS side, unnest([p_bad, -score]) AS risk
    FROM latest JOIN $scores ON origin = 'past' AND row_id = app_id
    WHERE is_bad IS NOT NULL AND score IS NOT NULL
), shares AS (
    SELECT *, (rank() OVER among_all + count(*) OVER among_all - rank() OVER in_class - count(*) OVER in_class) / 2
              / nullif(count(*) OVER (PARTITION BY bureau, side) - count(*) OVER (PARTITION BY bureau, side, is_bad), 0)
              AS below
    FROM estimates
    WINDOW among_all AS (PARTITION BY bureau, side ORDER BY risk),
           in_class AS (PARTITION BY bureau, side, is_bad ORDER BY risk)
), paired AS (
    SELECT bureau, is_bad, max(below) FILTER (side = 'bought') AS bought, max(below) FILTER (side = 'card') AS card
    FROM shares
    GROUP BY bureau, app_id, is_bad
)
SELECT bureau, count(*) FILTER (is_bad = 0) AS good, count(*) FILTER (is_bad = 1) AS bad,
       avg(bought) FILTER (is_bad = 1) AS auc, avg(card) FILTER (is_bad = 1) AS card_auc, auc - card_auc AS lead,
       sqrt(var_samp(bought - card) FILTER (is_bad = 0) / good + var_samp(bought - card) FILTER (is_bad = 1) / bad)
           AS standard_error,
       if(abs(lead) > 1.959963984540054 * standard_error, if(lead > 0, 'better', 'worse'), 'undecided') AS verdict
FROM paired
GROUP BY bureau
