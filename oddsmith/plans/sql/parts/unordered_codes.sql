credit_history, purpose, personal_status, other_debtors, inst_plans, housing, job, telephone, foreign_worker
