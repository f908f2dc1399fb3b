WITH months (first_day) AS (
    SELECT unnest(generate_series(date_trunc('month', min(rented_at)), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH))
    FROM rentals
)
SELECT
    year(first_day)::INT AS report_year,
    month(first_day)::INT AS report_month,
    count(DISTINCT rental_id) AS n_rentals,
    count(rental_id) AS n_lines,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM months
LEFT JOIN rentals ON date_trunc('month', rented_at) = first_day
LEFT JOIN payments USING (rental_id)
GROUP BY first_day
