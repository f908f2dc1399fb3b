-- Decides each customer's calls one after another. A debt that is never paid lasts until turn infinity.
WITH RECURSIVE calls AS (
    SELECT *, (row_number() OVER (ORDER BY changed_at, change_id))::DOUBLE AS turn
    FROM (SELECT DISTINCT change_id, changed_at, change_type, rental_id, customer_id FROM change_feed)
),
first_payments AS (
    SELECT rental_id, min(turn) AS paid
    FROM (
        SELECT rental_id, turn FROM calls WHERE change_type = 'payment_insert'
        UNION ALL SELECT rental_id, 0 FROM payments
    )
    GROUP BY rental_id
),
sound AS MATERIALIZED (
    SELECT
        change_id, customer_id, turn, coalesce(paid, 'infinity') AS paid,
        row_number() OVER (PARTITION BY customer_id ORDER BY turn) AS step
    FROM (FROM calls WHERE change_type = 'rental_insert' QUALIFY turn = min(turn) OVER (PARTITION BY rental_id))
    ANTI JOIN rentals USING (rental_id)
    LEFT JOIN first_payments USING (rental_id)
    WHERE rental_id IS NOT NULL
),
stored_debts AS (
    SELECT customer_id, max(coalesce(paid, 'infinity')) AS paid
    FROM rentals LEFT JOIN first_payments USING (rental_id)
    GROUP BY customer_id
),
states (customer_id, step, change_id, owes, blocked_until) AS (
    SELECT customer_id, 0::BIGINT, NULL::BIGINT, false, coalesce(paid, 0)
    FROM (SELECT DISTINCT customer_id FROM sound) LEFT JOIN stored_debts USING (customer_id)
    UNION ALL
    SELECT
        sound.customer_id, sound.step, sound.change_id, turn < blocked_until,
        if(turn < blocked_until, blocked_until, paid)
    FROM states JOIN sound ON sound.customer_id = states.customer_id AND sound.step = states.step + 1
)
SELECT
    change_id,
    rental_id,
    calls.customer_id,
    CASE WHEN sound.step IS NULL THEN 'bad_key' WHEN owes THEN 'owes' ELSE 'accepted' END AS outcome
FROM calls LEFT JOIN sound USING (change_id) LEFT JOIN states USING (change_id)
WHERE change_type = 'rental_insert'
