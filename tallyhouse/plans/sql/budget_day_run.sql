-- 2025-04-01 is the first of a month and not a Monday.
SELECT 1 AS step, 'daily_summary' AS job, 1 AS n_rows
UNION ALL SELECT 2, 'close_old_budgets', count(*) FROM budgets WHERE budget_date < DATE '2024-04-01'
UNION ALL SELECT 3, 'monthly_summary', 1
