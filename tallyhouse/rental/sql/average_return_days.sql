-- The mean is rounded in whole numbers, halves away from zero.
WITH loans AS (
    SELECT customer_id, sum(returned_at::DATE - rented_at::DATE) AS days, count(rented_at) AS n
    FROM rentals
    WHERE returned_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    ((sign(days) * ((20000 * abs(days) + n) // nullif(2 * n, 0)))::BIGINT * 0.0001)::DECIMAL(14, 4) AS avg_days
FROM loans
