-- One clean record per customer on 2026-01-15.
WITH contacts AS (
WITH conformed AS (
    SELECT person_id,
           regexp_replace(regexp_replace(phone, '(?i)ext.*$', ''), '[^0-9]', '', 'g') AS digits,
           nullif(lower(trim(email)), '') AS email
    FROM person_contact
), national AS (
    SELECT person_id, CASE WHEN length(digits) = 11 AND digits LIKE '1%' THEN substr(digits, 2) ELSE digits END AS phone_digits, email
    FROM conformed
)
SELECT person_id, phone_digits, min(email) AS email, count(*) AS source_rows
FROM national WHERE regexp_full_match(phone_digits, '[0-9]{10}')
GROUP BY 1, 2
), reach AS (SELECT person_id, min(phone_digits) AS phone, min(email) AS email FROM contacts GROUP BY 1),
persons AS (SELECT DISTINCT * FROM person)
SELECT c.cust_person_id, c.cust_id,
       array_to_string(list_transform(string_split(nullif(trim(regexp_replace(f_name, '\s+', ' ', 'g')), ''), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
       array_to_string(list_transform(string_split(nullif(trim(regexp_replace(l_name, '\s+', ' ', 'g')), ''), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
       CASE WHEN dob BETWEEN DATE '1901-01-01' AND DATE '2026-01-15' THEN dob END AS birth_date,
       CASE WHEN p.person_id IS NULL THEN NULL WHEN coalesce(trim(gender), '') = '' THEN 'unknown' WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F'
            WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M' ELSE 'other' END AS gender,
       nullif(trim(regexp_replace(street, '\s+', ' ', 'g')), '') AS street,
       array_to_string(list_transform(string_split(nullif(trim(regexp_replace(city, '\s+', ' ', 'g')), ''), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
       nullif(trim(regexp_replace(state, '\s+', ' ', 'g')), '') AS state,
       CASE WHEN regexp_full_match(split_part(trim(zip), '-', 1), '[0-9]{1,5}') THEN lpad(split_part(trim(zip), '-', 1), 5, '0') END AS zip5,
       phone, email
FROM shop_customer c LEFT JOIN persons p ON p.person_id = c.cust_person_id LEFT JOIN reach ON reach.person_id = c.cust_person_id
