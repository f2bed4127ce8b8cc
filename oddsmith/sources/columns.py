"""Column definitions for the lender's tables, grouped by role."""

# Credit application features and their data types, in schema order.
CREDIT_FEATURE_TYPES = {
    "status_account": "string",
    "duration": "int",
    "credit_history": "string",
    "purpose": "string",
    "amount": "int",
    "saving_account": "string",
    "present_emp": "string",
    "income_rate": "int",
    "personal_status": "string",
    "other_debtors": "string",
    "residence_info": "int",
    "property": "string",
    "age": "int",
    "inst_plans": "string",
    "housing": "string",
    "num_credits": "int",
    "job": "string",
    "dependents": "int",
    "telephone": "string",
    "foreign_worker": "string",
}
CREDIT_FEATURES = tuple(CREDIT_FEATURE_TYPES)
NUMERIC_FEATURES = tuple(
    name for name, dtype in CREDIT_FEATURE_TYPES.items() if dtype == "int"
)
CATEGORICAL_FEATURES = tuple(
    name for name, dtype in CREDIT_FEATURE_TYPES.items() if dtype == "string"
)

# Target codes for credit applications.
GOOD_TARGET = 1
BAD_TARGET = 2

# Loan statuses, grouped by outcome label.
GOOD_STATUSES = ("Current", "Fully Paid")
BAD_STATUSES = ("Charged Off", "Late (16-30 days)", "Late (31-120 days)")
INDETERMINATE_STATUSES = ("In Grace Period",)

# Amounts, percentages and account counts known at origination, in schema order.
LOAN_MEASURES = (
    "loan_amnt",
    "funded_amnt",
    "funded_amnt_inv",
    "installment",
    "annual_inc",
    "annual_inc_joint",
    "dti",
    "delinq_2yrs",
    "inq_last_6mths",
    "mths_since_last_delinq",
    "mths_since_last_record",
    "mths_since_last_major_derog",
    "open_acc",
    "total_acc",
    "pub_rec",
    "mort_acc",
    "acc_now_delinq",
    "revol_bal",
    "total_rev_hi_lim",
    "bc_util",
    "tot_cur_bal",
    "avg_cur_bal",
    "tot_coll_amt",
    "num_bc_sats",
    "num_bc_tl",
    "num_rev_tl_bal_gt_0",
    "num_rev_accts",
    "policy_code",
)
LOAN_CATEGORIES = (
    "term",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
    "addr_state",
    "application_type",
    "pymnt_plan",
    "disbursement_method",
)
LOAN_FREE_TEXTS = ("emp_title", "zip_code", "title")
LOAN_MONTHS = ("issue_d", "earliest_cr_line", "sec_app_earliest_cr_line")

# The lender's own risk rating. A model trained on these columns would only learn to reproduce it.
RATING_COLUMNS = ("grade", "sub_grade", "int_rate")

# Columns populated after origination, in schema order. Using them as features causes target leakage.
POST_ORIGINATION_TEXTS = (
    "initial_list_status",
    "last_credit_pull_d",
    "last_pymnt_d",
    "next_pymnt_d",
)
POST_ORIGINATION_AMOUNTS = (
    "last_pymnt_amnt",
    "out_prncp",
    "out_prncp_inv",
    "total_pymnt",
    "total_pymnt_inv",
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "recoveries",
    "collection_recovery_fee",
    "settlement_percentage",
)
POST_ORIGINATION_COLUMNS = POST_ORIGINATION_TEXTS + POST_ORIGINATION_AMOUNTS
