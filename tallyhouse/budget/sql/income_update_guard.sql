WITH calls AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM change_feed WHERE income_id IS NOT NULL)
),
created AS (
    FROM calls WHERE change_type = 'income_insert' QUALIFY turn = min(turn) OVER (PARTITION BY income_id)
),
updates AS (SELECT *, coalesce(amount, 0) >= 0 AS applied FROM calls WHERE change_type = 'income_update')
SELECT
    created.income_id,
    if(bool_or(applied), last(updates.amount ORDER BY updates.turn) FILTER (applied), created.amount) AS amount,
    count(*) FILTER (applied) AS n_applied,
    count(*) FILTER (NOT applied) AS n_rejected
FROM created LEFT JOIN updates ON updates.income_id = created.income_id AND updates.turn > created.turn
GROUP BY created.income_id, created.amount
