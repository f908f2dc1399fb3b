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
        SELECT rental_id, customer_id, inventory_id, rented_at, 0::DOUBLE AS born FROM rentals
        UNION ALL
        SELECT rental_id, customer_id, inventory_id, changed_at, turn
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
granted AS MATERIALIZED (FROM loans ANTI JOIN (FROM states WHERE owes) USING (rental_id)),
-- Everything is counted anew before the first call and after each day's last.
days AS (SELECT changed_at::DATE AS change_date, max(turn) AS closing FROM calls GROUP BY ALL UNION ALL SELECT NULL, 0),
existing AS MATERIALIZED (
    SELECT
        closing, date_trunc('month', rented_at)::DATE AS month_start, inventory_id,
        greatest(count(turn), 1) AS n_lines, sum(amount) AS revenue
    FROM days
    JOIN granted ON born <= closing AND closing < gone
    LEFT JOIN all_payments ON all_payments.rental_id = granted.rental_id AND turn <= closing
    GROUP BY closing, granted.rental_id, rented_at, inventory_id
),
recounts AS (
    SELECT
        change_date, month_start, NULL::BIGINT AS category_id, count(n_lines) AS n_rentals,
        coalesce(sum(n_lines), 0)::BIGINT AS n_lines, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM days
    CROSS JOIN (SELECT DISTINCT month_start FROM existing WHERE month_start IS NOT NULL)
    LEFT JOIN existing USING (closing, month_start)
    GROUP BY change_date, month_start
    UNION ALL
    SELECT change_date, NULL, category_id, count(n_lines), NULL, NULL
    FROM days
    CROSS JOIN film_categories
    LEFT JOIN (FROM existing JOIN inventory USING (inventory_id)) USING (closing, film_id)
    GROUP BY change_date, category_id
)
FROM recounts
WINDOW so_far AS (PARTITION BY month_start, category_id ORDER BY change_date NULLS FIRST)
QUALIFY if(
    change_date IS NULL,
    category_id IS NOT NULL OR n_rentals > 0,
    [n_rentals, n_lines, revenue] IS DISTINCT FROM lag([n_rentals, n_lines, revenue]) OVER so_far
)
