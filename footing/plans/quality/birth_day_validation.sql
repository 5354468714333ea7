SELECT email, birthDay, count(*) AS saves, birthYear,
       CASE WHEN NOT regexp_full_match(birthDay, '\d{4}-\d\d-\d\d') THEN 'bad_format'
            WHEN birthYear < '1900' THEN 'too_early'
            WHEN try_cast(birthDay AS DATE) IS NULL THEN 'no_such_day'
            WHEN try_cast(birthDay AS DATE) > min(record_time)::DATE THEN 'future'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN try_cast(birthDay AS DATE) END AS birth_date
FROM profile_saves
GROUP BY email, birthDay, birthYear
