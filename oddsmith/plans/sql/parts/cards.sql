SELECT b.*, t.coef,
       round_even(-20 / ln(2) * t.coef * woe, 0)::INT AS points,
       round_even(600 - 20 / ln(2) * ln(60) - 20 / ln(2) * i.coef, 0)::INT AS base_points
FROM model_bins AS b
JOIN model_terms AS t ON t.model_name = b.model_name AND t.term = b.feature
JOIN model_terms AS i ON i.model_name = b.model_name AND i.term = 'intercept'
