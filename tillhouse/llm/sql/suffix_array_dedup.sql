-- Texts are taken as hexadecimal digits, two for each byte.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, hex(encode(coalesce(text, ''))) AS digits,
        strlen(digits) // 2 AS n_bytes
    FROM documents
),
windows AS (
    SELECT row_no, doc_id, first + step AS place, stretch[2 * step + 1 : 2 * step + 100] AS window_digits
    FROM (
        SELECT row_no, doc_id, first, digits[2 * first + 1 : 2 * first + 600] AS stretch
        FROM (SELECT *, unnest(range(0, n_bytes, 250)) AS first FROM texts)
    ), range(250) AS steps(step)
    WHERE 2 * step < strlen(stretch)
),
repeated AS (
    SELECT row_no, place, window_digits[1:2] AS byte,
        coalesce(strlen(window_digits) = 100 AND min(doc_id) OVER (PARTITION BY window_digits) < doc_id, false)
            AS starts
    FROM windows
),
covered AS (
    SELECT *, bool_or(starts) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS goes,
        bool_or(starts) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS went
    FROM repeated
)
SELECT doc_id, n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (goes AND went IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM (SELECT row_no, doc_id, n_bytes FROM texts) LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id, n_bytes
