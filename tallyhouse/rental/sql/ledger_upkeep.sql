WITH RECURSIVE calls AS MATERIALIZED (
    SELECT *, (row_number() OVER (ORDER BY changed_at, change_id))::DOUBLE AS turn
    FROM (SELECT DISTINCT * FROM change_feed)
),
all_payments AS MATERIALIZED (
    SELECT rental_id, amount, turn FROM calls WHERE change_type = 'payment_insert'
    UNION ALL SELECT rental_id, amount, 0 FROM payments
),
-- Stored rentals and sound calls, each with the turns on which it would begin, go and stop being owed.
loans AS MATERIALIZED (
    SELECT
        *,
        (SELECT coalesce(min(turn), 'infinity') FROM calls
         WHERE change_type = 'rental_delete' AND rental_id = loan.rental_id AND turn > born) AS gone,
        (SELECT coalesce(min(turn), 'infinity') FROM all_payments WHERE rental_id = loan.rental_id) AS paid,
        if(born = 0, 0, row_number() OVER (PARTITION BY customer_id, born = 0 ORDER BY born)) AS step
    FROM (
        SELECT rental_id, customer_id, inventory_id, staff_id, rented_at, returned_at, 0::DOUBLE AS born FROM rentals
        UNION ALL
        SELECT rental_id, customer_id, inventory_id, staff_id, changed_at, NULL, turn
        FROM (FROM calls WHERE change_type = 'rental_insert' QUALIFY turn = min(turn) OVER (PARTITION BY rental_id))
        ANTI JOIN rentals USING (rental_id)
        WHERE rental_id IS NOT NULL
    ) AS loan
),
-- Decides each customer's calls one after another.
states (customer_id, step, rental_id, owes, blocked_until) AS (
    SELECT customer_id, 0::BIGINT, NULL::BIGINT, false, max(if(born = 0, least(paid, gone), 0))
    FROM loans GROUP BY customer_id
    UNION ALL
    SELECT
        loans.customer_id, loans.step, loans.rental_id, born < blocked_until,
        if(born < blocked_until, blocked_until, least(paid, gone))
    FROM states JOIN loans ON loans.customer_id = states.customer_id AND loans.step = states.step + 1
),
granted AS MATERIALIZED (FROM loans ANTI JOIN (FROM states WHERE owes) USING (rental_id))
SELECT
    rental_id,
    date_trunc('month', rented_at)::DATE AS month_start,
    customer_id, staff_id, rented_at, returned_at, film_id, store_id, language_id, rental_rate,
    (SELECT coalesce(list(category_id ORDER BY category_id), []) FROM film_categories
     WHERE film_id = inventory.film_id) AS category_ids,
    (SELECT count(*) FROM all_payments WHERE rental_id = granted.rental_id) AS n_payments,
    (SELECT coalesce(sum(amount), 0) FROM all_payments WHERE rental_id = granted.rental_id)::DECIMAL(20, 2) AS revenue
FROM granted LEFT JOIN inventory USING (inventory_id) LEFT JOIN films USING (film_id)
WHERE isinf(gone)
