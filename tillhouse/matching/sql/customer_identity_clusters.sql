WITH RECURSIVE known AS (FROM customer_dim WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(customer_email, ' ')) AS contact FROM known
    UNION
    SELECT customer_id, 'phone', regexp_replace(customer_phone, '[^0-9]', '', 'g') FROM known
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE NOT regexp_full_match(contact, '0*|nan|none@example[.]com')
),
reach(customer_id, one) AS (
    SELECT customer_id, customer_id FROM known
    UNION
    SELECT customer_id, other FROM reach JOIN links USING (one)
)
SELECT customer_id, min(one) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id
