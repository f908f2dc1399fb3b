-- The percentage is rounded in whole numbers, halves away from zero.
WITH totals AS (
    SELECT budget_id, budgets.amount, coalesce(sum(expenses.amount), 0)::DECIMAL(20, 2) AS spent
    FROM budgets LEFT JOIN expenses USING (budget_id)
    GROUP BY ALL
),
cents AS (SELECT *, (spent * 100)::HUGEINT AS used, (amount * 100)::HUGEINT AS granted FROM totals)
SELECT
    budget_id,
    spent,
    (amount - spent)::DECIMAL(20, 2) AS balance,
    (0.01 * CASE
        WHEN granted = 0 THEN 0
        ELSE sign(used) * sign(granted) * ((20000 * abs(used) + abs(granted)) // (2 * abs(granted)))
    END::DECIMAL(20, 0))::DECIMAL(20, 2) AS pct_spent
FROM cents
