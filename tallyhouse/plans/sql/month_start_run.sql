WITH copies_rented AS (FROM rentals JOIN inventory USING (inventory_id)),
revenue AS (
    SELECT coalesce(sum(amount), 0)
    FROM rentals JOIN payments USING (rental_id)
    WHERE date_trunc('month', rented_at) = DATE '2025-03-01'
),
owed AS (
    SELECT coalesce(sum(rental_rate), 0)
    FROM copies_rented
    SEMI JOIN renters USING (customer_id) ANTI JOIN payments USING (rental_id) JOIN films USING (film_id)
),
recent AS (FROM copies_rented WHERE rented_at >= TIMESTAMP '2024-04-01'),
pairs AS (SELECT count(*) FROM copies_rented JOIN film_categories USING (film_id)),
steps (step, job, n_rows, total) AS (
    SELECT 1, 'monthly_report', 1, (FROM revenue)
    UNION ALL SELECT 2, 'balances', count(*), (FROM owed) FROM renters
    UNION ALL SELECT 3, 'idle_alerts', count(*), NULL FROM films ANTI JOIN recent USING (film_id)
    UNION ALL SELECT 4, 'audit_purge', count(*), NULL FROM renters
    UNION ALL SELECT 5, 'category_counts', count(DISTINCT category_id), (FROM pairs) FROM film_categories
)
SELECT step, job, n_rows, total::DECIMAL(20, 2) AS total FROM steps
