SELECT request_id,
       MAP {'NA': 1, 'A14': 2, 'A11': 3, 'A12': 4, 'A13': 5}[coalesce(status_account, 'NA')] AS status_account_rank,
       MAP {'NA': 1, 'A65': 1, 'A61': 3, 'A62': 5, 'A63': 6, 'A64': 8}[coalesce(saving_account, 'NA')]
           AS saving_account_rank,
       MAP {'NA': 1, 'A71': 2, 'A72': 5, 'A73': 6, 'A74': 8, 'A75': 10}[coalesce(present_emp, 'NA')]
           AS present_emp_rank,
       MAP {'NA': 1, 'A124': 1, 'A123': 4, 'A122': 6, 'A121': 9}[coalesce(property, 'NA')] AS property_rank
FROM $live_requests
