WITH counts AS (
    SELECT feature, sum(1 - is_bad)::DOUBLE AS g, sum(is_bad)::DOUBLE AS b, g + b AS n,
           nullif(sum(g) OVER own, 0) AS all_g, nullif(sum(b) OVER own, 0) AS all_b, all_g + all_b AS all_n
    FROM $binned_values JOIN model_bins USING (model_name, feature, bin_no)
    WHERE origin = 'loan' AND is_bad IS NOT NULL AND kind != 'missing'
    GROUP BY feature, bin_no
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(n)::INT AS bins,
       sum((g - n * all_g / all_n) ** 2 / (n * all_g / all_n) + (b - n * all_b / all_n) ** 2 / (n * all_b / all_n))
           AS chi_square,
       if(min(g * b) > 0, sum((b / all_b - g / all_g) * ln(nullif(b, 0) / all_b / (nullif(g, 0) / all_g))), NULL) AS iv,
       if(min(g * b) > 0,
          1 - sum(g * ln(nullif(g, 0) / n) + b * ln(nullif(b, 0) / n))
              / max(all_g * ln(all_g / all_n) + all_b * ln(all_b / all_n)),
          NULL) AS entropy_gain
FROM (SELECT DISTINCT feature FROM model_bins WHERE model_name = 'loan') LEFT JOIN counts USING (feature)
GROUP BY feature
