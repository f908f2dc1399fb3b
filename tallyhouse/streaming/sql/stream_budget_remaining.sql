SELECT
    budgets.budget_id,
    CASE
        WHEN count(expenses.amount) = count(expenses.budget_id) THEN budgets.amount - coalesce(sum(expenses.amount), 0)
    END::DECIMAL(20, 2) AS remaining,
    count(expenses.budget_id) AS n_expenses
FROM budgets LEFT JOIN expenses USING (budget_id)
GROUP BY budgets.budget_id, budgets.amount
