SELECT DISTINCT change_id, budgets.*
FROM change_feed JOIN budgets USING (budget_id)
WHERE change_type = 'budget_get'
