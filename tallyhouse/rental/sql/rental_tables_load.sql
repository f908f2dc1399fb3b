WITH good_listings AS (FROM film_categories SEMI JOIN films USING (film_id)),
good_copies AS (FROM inventory WHERE film_id IS NULL OR film_id IN (SELECT film_id FROM films)),
good_rentals AS (
    FROM rentals
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM renters))
        AND (inventory_id IS NULL OR inventory_id IN (SELECT inventory_id FROM good_copies))
),
good_payments AS (
    FROM payments
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM renters))
        AND (rental_id IS NULL OR rental_id IN (SELECT rental_id FROM good_rentals))
),
counts (table_name, n_read, n_loaded) AS (
    SELECT 'renters', count(*), count(*) FROM renters
    UNION ALL SELECT 'films', count(*), count(*) FROM films
    UNION ALL SELECT 'film_categories', count(*), (SELECT count(*) FROM good_listings) FROM film_categories
    UNION ALL SELECT 'inventory', count(*), (SELECT count(*) FROM good_copies) FROM inventory
    UNION ALL SELECT 'rentals', count(*), (SELECT count(*) FROM good_rentals) FROM rentals
    UNION ALL SELECT 'payments', count(*), (SELECT count(*) FROM good_payments) FROM payments
)
SELECT *, n_read - n_loaded AS n_quarantined FROM counts
