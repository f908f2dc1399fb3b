SELECT table_name, date_trunc('month', dated)::DATE AS month_start, count(*) AS n_rows
FROM (
    SELECT 'rentals' AS table_name, rented_at AS dated FROM rentals
    UNION ALL SELECT 'payments', paid_at FROM payments
)
GROUP BY ALL
