WITH versions AS (
    SELECT customer_id, NULL AS changed_at, NULL AS change_id, first_name, last_name, email FROM renters
    UNION ALL
    SELECT customer_id, changed_at, change_id, first_name, last_name, email
    FROM change_feed SEMI JOIN renters USING (customer_id)
    WHERE change_type = 'renter_update'
)
SELECT customer_id, first_name, last_name, email, change_id AS last_change_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
