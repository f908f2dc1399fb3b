-- Applies each budget's calls one after another.
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY budget_id ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT change_id, changed_at, change_type, budget_id, budget_name, amount FROM change_feed)
    WHERE change_type IN ('expense_insert', 'budget_delete')
        OR (change_type = 'budget_update' AND coalesce(length(budget_name), 0) <= 100)
),
states (budget_id, turn, deleted, has_expenses, budget_name, amount, n_logged) AS (
    SELECT
        budget_id, 0::BIGINT, false, EXISTS (FROM expenses WHERE expenses.budget_id = budgets.budget_id),
        budget_name, amount::DECIMAL(20, 2), 0::BIGINT
    FROM budgets
    UNION ALL
    SELECT
        states.budget_id,
        calls.turn,
        change_type = 'budget_delete' AND NOT has_expenses,
        has_expenses OR change_type = 'expense_insert',
        if(change_type = 'budget_update', calls.budget_name, states.budget_name),
        CASE change_type
            WHEN 'budget_update' THEN calls.amount
            WHEN 'expense_insert' THEN states.amount - calls.amount
            ELSE states.amount
        END,
        n_logged + (change_type <> 'budget_delete')::INT
    FROM states JOIN calls ON calls.budget_id = states.budget_id AND calls.turn = states.turn + 1
    WHERE NOT deleted
)
SELECT budget_id, deleted, budget_name, amount, n_logged
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY budget_id)
