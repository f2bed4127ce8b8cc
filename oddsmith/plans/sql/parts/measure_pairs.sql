WITH measures AS MATERIALIZED (SELECT loan_id, feature, place, x FROM $loan_values WHERE is_measure)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.place < b.place AS in_table_order, count(a.x + b.x) AS n,
       if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS r
FROM measures AS a JOIN measures AS b USING (loan_id)
GROUP BY ALL
