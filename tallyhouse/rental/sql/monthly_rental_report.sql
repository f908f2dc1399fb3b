SELECT
    2025 AS report_year,
    3 AS report_month,
    count(DISTINCT rental_id) AS n_rentals,
    count(*) AS n_lines,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
    TIMESTAMP '2025-04-01' AS generated_at
FROM rentals LEFT JOIN payments USING (rental_id)
WHERE date_trunc('month', rented_at) = DATE '2025-03-01'
