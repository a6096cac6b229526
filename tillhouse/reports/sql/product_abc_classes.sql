WITH
-- include priced_lines
ranked AS (
    SELECT product_id, earned, row_number() OVER best_first AS rank_no, sum(earned) OVER best_first AS so_far,
        sum(earned) OVER () AS total
    FROM (SELECT product_id, round(sum(amount), 2) AS earned FROM priced_lines GROUP BY product_id)
    WHERE earned > 0
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, rank_no, earned::DOUBLE AS revenue,
    (so_far * 100)::DOUBLE / (total * 100)::DOUBLE AS cumulative_share,
    CASE WHEN so_far - earned < total * 0.8 THEN 'A' WHEN so_far - earned < total * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
