duration, amount, income_rate, residence_info, age, num_credits, dependents
