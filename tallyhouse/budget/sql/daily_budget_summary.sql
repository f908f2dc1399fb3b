SELECT
    DATE '2025-04-01' AS summary_date,
    (SELECT count(*) FROM budgets) AS n_budgets,
    (SELECT sum(amount) FROM expenses)::DECIMAL(20, 2) AS total_expenses
