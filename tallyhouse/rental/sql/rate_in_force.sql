WITH calls AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn FROM (SELECT DISTINCT * FROM change_feed)
),
requests AS (
    SELECT change_id, turn, films.film_id, rental_rate
    FROM calls JOIN inventory USING (inventory_id) JOIN films ON films.film_id = inventory.film_id
    WHERE change_type = 'rental_insert'
),
updates AS (FROM calls WHERE change_type = 'film_update' AND coalesce(abs(amount), 0) < 100)
SELECT
    requests.change_id,
    requests.film_id,
    if(updates.change_id IS NULL, rental_rate, updates.amount)::DECIMAL(4, 2) AS rate,
    updates.change_id AS rate_change_id
FROM requests ASOF LEFT JOIN updates ON updates.film_id = requests.film_id AND requests.turn > updates.turn
