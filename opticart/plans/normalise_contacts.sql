-- Contacts conformed to ten-digit phones and trimmed lower-case emails, one row per person and phone.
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
