-- The plain score that the learned risk is measured against, and what happened.
SELECT
    customer_id,
    epoch(TIMESTAMP '2024-04-01' - max(rented_at) FILTER (rented_at < TIMESTAMP '2024-04-01')) AS idle,
    max(rented_at) < TIMESTAMP '2024-04-01' AS lapsed
FROM rentals SEMI JOIN renters USING (customer_id)
GROUP BY customer_id
HAVING idle IS NOT NULL
