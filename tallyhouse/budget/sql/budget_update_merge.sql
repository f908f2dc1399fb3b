WITH versions AS (
    SELECT budget_id, NULL AS changed_at, NULL AS change_id, budget_name, amount FROM budgets
    UNION
    SELECT budget_id, changed_at, change_id, budget_name, amount
    FROM change_feed
    WHERE change_type = 'budget_update' AND coalesce(length(budget_name), 0) <= 100
)
SELECT
    budget_id, versions.budget_name, versions.amount, budget_date, budget_status,
    count(change_id) OVER (PARTITION BY budget_id) AS n_logged
FROM budgets JOIN versions USING (budget_id)
QUALIFY row_number() OVER (PARTITION BY budget_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
