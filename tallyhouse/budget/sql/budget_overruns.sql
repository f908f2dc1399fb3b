WITH balances AS (
    SELECT
        budget_id,
        spent_at,
        (budgets.amount - sum(expenses.amount) OVER (PARTITION BY budget_id ORDER BY spent_at))::DECIMAL(20, 2)
            AS balance
    FROM budgets JOIN expenses USING (budget_id)
    WHERE expenses.amount IS NOT NULL AND spent_at IS NOT NULL
)
SELECT
    budget_id,
    min(spent_at) FILTER (balance < 0) AS overrun_at,
    arg_min(balance, spent_at) FILTER (balance < 0) AS balance_then,
    arg_max(balance, spent_at) AS balance_final
FROM balances
GROUP BY budget_id
HAVING min(balance) < 0
