SELECT *, row_number() OVER (ORDER BY n_rentals DESC, customer_id) AS place
FROM (
    SELECT customer_id, first_name, last_name, count(*) AS n_rentals
    FROM rentals JOIN renters USING (customer_id)
    GROUP BY ALL
)
