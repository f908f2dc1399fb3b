SELECT customer_id, sum(returned_at::DATE - rented_at::DATE)::BIGINT AS total_days
FROM rentals
WHERE returned_at IS NOT NULL AND rented_at >= TIMESTAMP '2025-03-01'
GROUP BY ALL
