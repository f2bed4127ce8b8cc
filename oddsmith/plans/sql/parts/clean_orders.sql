SELECT * EXCLUDE (target, apply_day, job_day) REPLACE (
           replace(replace(replace(replace(replace(replace(
               status_account, ' ', ''), '%', ''), '/t', ''), '$', ''), '@', ''), ';', '') AS status_account,
           if(apply_day SIMILAR TO '\d{4}-\d\d?-\d\d?' AND apply_day >= '0001',
              try_cast(apply_day AS DATE), NULL) AS apply_time,
           if(job_day SIMILAR TO '\d{4}-\d\d?-\d\d?' AND job_day >= '0001',
              try_cast(job_day AS DATE), NULL) AS job_time),
       if(target IN (1, 2), target - 1, NULL) AS is_bad
FROM (
    SELECT *, replace(split_part(apply_time, ' ', 1), '/', '-') AS apply_day,
           replace(split_part(job_time, ' ', 1), '/', '-') AS job_day
    FROM $first_entries
)
