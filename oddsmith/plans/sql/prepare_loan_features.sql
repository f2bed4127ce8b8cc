WITH parsed AS (
    SELECT loan_id, is_bad, trim(replace(revol_util, '%', '')) AS percent,
           if(isfinite(COLUMNS($measure_names)), COLUMNS($measure_names), NULL) AS "\0",
           if(regexp_full_match(COLUMNS('issue_d|.*_cr_line'), '[A-Za-z]{3}-\d{4}'),
              try_strptime(COLUMNS('issue_d|.*_cr_line'), '%b-%Y')::DATE, NULL) AS "\0"
    FROM $labelled_loans
), rates AS (
    SELECT *, installment * 12 / if(annual_inc = 0, 10, annual_inc) AS burden,
           tot_coll_amt / nullif(installment, 0) AS in_collection
    FROM parsed
)
SELECT loan_id, is_bad,
       if(percent SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(percent AS DOUBLE), NULL) AS revol_util,
       round_even((issue_d - earliest_cr_line) / 30, 0)::INT AS mth_interval,
       round_even((issue_d - sec_app_earliest_cr_line) / 30, 0)::INT AS sec_mth_interval,
       month(issue_d)::INT AS issue_m,
       CASE WHEN burden >= 2 THEN 2 WHEN burden >= 1 THEN 1 ELSE burden END AS pay_in_rate,
       if(in_collection > 1, 1, in_collection) AS coll_loan_rate,
       open_acc / nullif(total_acc, 0) AS credit_open_rate,
       revol_bal / nullif(tot_cur_bal, 0) AS revol_total_rate,
       num_bc_sats / nullif(num_bc_tl, 0) AS good_bankcard_rate,
       num_rev_tl_bal_gt_0 / nullif(num_rev_accts, 0) AS good_rev_accts_rate
FROM rates
