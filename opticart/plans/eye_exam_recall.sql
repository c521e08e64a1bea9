-- Customers whose latest prescription is older than 2024-01-15, with their smallest phone and email.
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
latest AS (SELECT cust_person_id, max(issue_date) AS last_issue_date FROM prescription GROUP BY 1)
SELECT c.cust_person_id, c.cust_id, last_issue_date, phone, email
FROM shop_customer c JOIN latest USING (cust_person_id) LEFT JOIN reach ON reach.person_id = c.cust_person_id
WHERE last_issue_date < DATE '2024-01-15'
