['loan_amnt', 'funded_amnt', 'funded_amnt_inv', 'installment', 'annual_inc', 'annual_inc_joint', 'dti',
 'delinq_2yrs', 'inq_last_6mths', 'mths_since_last_delinq', 'mths_since_last_record',
 'mths_since_last_major_derog', 'open_acc', 'total_acc', 'pub_rec', 'mort_acc', 'acc_now_delinq', 'revol_bal',
 'total_rev_hi_lim', 'bc_util', 'tot_cur_bal', 'avg_cur_bal', 'tot_coll_amt', 'num_bc_sats', 'num_bc_tl',
 'num_rev_tl_bal_gt_0', 'num_rev_accts', 'policy_code']
