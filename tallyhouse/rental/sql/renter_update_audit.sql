WITH versions AS (
    SELECT customer_id, NULL AS changed_at, NULL AS change_id, first_name, last_name, email FROM renters
    UNION
    SELECT customer_id, changed_at, change_id, first_name, last_name, email
    FROM change_feed SEMI JOIN renters USING (customer_id)
    WHERE change_type = 'renter_update'
),
images AS (
    SELECT *, 'nombre:' || first_name || ', apellidos:' || last_name || ', email:' || email AS image FROM versions
)
SELECT
    change_id,
    customer_id,
    changed_at AS logged_at,
    'UPDATE' AS action,
    lag(image) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id) AS old_data,
    image AS new_data
FROM images
QUALIFY change_id IS NOT NULL
