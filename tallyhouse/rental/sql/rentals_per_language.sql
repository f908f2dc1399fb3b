WITH languages AS (SELECT language_id, min(language_name) AS language_name FROM films GROUP BY ALL),
rented AS (
    SELECT language_id, count(*) AS n_rentals
    FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
    WHERE rented_at >= TIMESTAMP '2025-03-01'
    GROUP BY ALL
)
SELECT * FROM languages JOIN rented USING (language_id)
