WITH RECURSIVE traits AS (
    SELECT DISTINCT email, birthDay, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM profile_saves
),
links AS MATERIALIZED (
    SELECT a.email, b.email AS other FROM traits a JOIN traits b USING (spelling)
    UNION
    SELECT a.email, b.email FROM traits a JOIN traits b USING (birthDay, digits)
    WHERE birthDay <> '' AND digits <> ''
),
reached AS (
    SELECT email, other FROM links
    UNION
    SELECT reached.email, links.other FROM reached JOIN links ON reached.other = links.email
)
SELECT email, min(other) AS group_email, count(*) AS group_size FROM reached GROUP BY email
