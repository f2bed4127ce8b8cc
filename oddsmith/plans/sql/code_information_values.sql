SELECT feature, sum(iv_part) AS iv FROM $credit_woe GROUP BY feature
