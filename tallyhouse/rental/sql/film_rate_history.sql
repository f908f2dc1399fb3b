WITH versions AS (
    SELECT film_id, NULL AS changed_at, NULL AS change_id, rental_rate AS rate FROM films
    UNION
    SELECT film_id, changed_at, change_id, try_cast(amount AS DECIMAL(4, 2))
    FROM change_feed SEMI JOIN films USING (film_id)
    WHERE change_type = 'film_update' AND coalesce(abs(amount), 0) < 100
)
SELECT
    change_id,
    film_id,
    changed_at,
    lag(rate) OVER (PARTITION BY film_id ORDER BY changed_at NULLS FIRST, change_id) AS old_rate,
    rate AS new_rate
FROM versions
QUALIFY old_rate <> new_rate
