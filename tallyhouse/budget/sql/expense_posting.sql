WITH calls AS (SELECT DISTINCT * FROM change_feed WHERE change_type = 'expense_insert')
SELECT
    budget_id,
    CASE
        WHEN count(calls.amount) = count(change_id) THEN budgets.amount - coalesce(sum(calls.amount), 0)
    END::DECIMAL(20, 2) AS amount,
    count(change_id) AS n_posted
FROM budgets LEFT JOIN calls USING (budget_id)
GROUP BY budget_id, budgets.amount
