WITH period AS MATERIALIZED (
    SELECT
        date_trunc('month', rented_at)::DATE AS month_start, film_id, store_id, language_id,
        NOT EXISTS (FROM payments WHERE rental_id = rentals.rental_id) AS is_unpaid,
        (SELECT sum(amount) FROM payments WHERE rental_id = rentals.rental_id) AS paid
    FROM rentals LEFT JOIN inventory USING (inventory_id) LEFT JOIN films USING (film_id)
    WHERE rented_at >= DATE '2025-01-01' AND rented_at < DATE '2025-04-01'
)
SELECT
    month_start, dimension, member_id, count(*) AS n_rentals, count(*) FILTER (is_unpaid) AS n_unpaid,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT *, 'all' AS dimension, NULL::BIGINT AS member_id FROM period
    UNION ALL SELECT *, 'store', store_id FROM period
    UNION ALL SELECT *, 'language', language_id FROM period
    UNION ALL SELECT period.*, 'category', category_id FROM period JOIN film_categories USING (film_id)
)
GROUP BY ALL
