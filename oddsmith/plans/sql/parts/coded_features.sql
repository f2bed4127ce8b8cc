status_account, credit_history, purpose, saving_account, present_emp, personal_status, other_debtors,
property, inst_plans, housing, job, telephone, foreign_worker
