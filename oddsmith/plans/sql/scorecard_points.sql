SELECT model_name, feature, bin_no,
       CASE kind WHEN 'range' THEN printf('(%.10g, %.10g]', bin_low, bin_up)
                 WHEN 'levels' THEN '{' || array_to_string(members, ', ') || '}'
                 ELSE 'missing or unlisted' END AS label,
       woe, coef, points, base_points
FROM $cards
