"""Table definitions for the budget package."""

from tallyhouse.sources.tables import Table

BUDGETS = Table(
    "budgets",
    "budget_id bigint, budget_name string, amount decimal(10,2), budget_date date, budget_status string",
    key=("budget_id",),
    max_lengths={"budget_name": 100},
    is_input=True,
)
# Identical rows represent separate expenses and must not be deduplicated.
EXPENSES = Table(
    "expenses",
    "budget_id bigint, amount decimal(10,2), spent_at timestamp_ntz",
    is_input=True,
)

# Full extract from an external system. It uses the same IDs as BUDGETS and may have multiple rows per budget.
EXTERNAL_BUDGETS = Table(
    "outside_budgets",
    "budget_id bigint, budget_name string, amount decimal(10,2), budget_date date",
    is_input=True,
)
EXTERNAL_EXPENSES = Table("outside_expenses", EXPENSES.ddl, is_input=True)

# Output tables populated by jobs.
INCOMES = Table("incomes", "income_id bigint, amount decimal(10,2)", key=("income_id",))
DELETED_BUDGETS = Table("deleted_budgets", BUDGETS.ddl)
BUDGET_LOG = Table(
    "budget_log", "budget_id bigint, action string, logged_at timestamp_ntz"
)
DAILY_SUMMARIES = Table(
    "daily_budget_summaries",
    "summary_date date, n_budgets bigint, total_expenses decimal(20,2)",
    key=("summary_date",),
)
MONTHLY_SUMMARIES = Table(
    "monthly_budget_summaries",
    "report_month string, n_budgets bigint, total_expenses decimal(20,2)",
    key=("report_month",),
)
SYNC_ACTIONS = Table(
    "budget_sync_actions",
    "synced_at timestamp_ntz, budget_id bigint, action string, n_posted bigint, error string",
)
SYNC_QUARANTINE = Table(
    "budget_sync_quarantine",
    """synced_at timestamp_ntz, budget_id bigint, action string, budget_name string, amount decimal(20,2),
    budget_date date, error string""",
)
SCHEDULE_RUNS = Table(
    "budget_schedule_runs",
    "run_date date, n_budgets bigint, total_expenses decimal(20,2), n_closed bigint, n_log_entries bigint",
)
