SELECT app_id, is_bad, (ntile(5) OVER (ORDER BY app_id))::INT AS fold,
       (ntile(3) OVER (PARTITION BY is_bad ORDER BY app_id))::INT AS stratified_fold
FROM $labelled_applications
