SELECT staff_id, count(*) AS n_rentals
FROM rentals
WHERE staff_id IS NOT NULL
GROUP BY ALL
