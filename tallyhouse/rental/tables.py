"""Table definitions for the rental chain. A rental's film and store come from its copy in ``inventory``."""

from tallyhouse.sources.tables import Table

RENTERS = Table(
    "renters",
    """customer_id bigint, first_name string, last_name string, email string, city_id bigint, city_name string,
    is_active tinyint, created_at timestamp_ntz""",
    key=("customer_id",),
    is_input=True,
)
FILMS = Table(
    "films",
    """film_id bigint, title string, running_minutes int, rental_rate decimal(4,2), language_id bigint,
    language_name string""",
    key=("film_id",),
    is_input=True,
)
FILM_CATEGORIES = Table(
    "film_categories",
    "film_id bigint, category_id bigint, category_name string",
    key=("film_id", "category_id"),
    parents={"film_id": FILMS},
    is_input=True,
)
INVENTORY = Table(
    "inventory",
    "inventory_id bigint, film_id bigint, store_id bigint",
    key=("inventory_id",),
    parents={"film_id": FILMS},
    is_input=True,
)
RENTALS = Table(
    "rentals",
    """rental_id bigint, customer_id bigint, inventory_id bigint, staff_id bigint, rented_at timestamp_ntz,
    returned_at timestamp_ntz""",
    key=("rental_id",),
    parents={"customer_id": RENTERS, "inventory_id": INVENTORY},
    is_input=True,
    dated_by="rented_at",
    month="rented_month",
)
PAYMENTS = Table(
    "payments",
    "payment_id bigint, rental_id bigint, customer_id bigint, amount decimal(10,2), paid_at timestamp_ntz",
    key=("payment_id",),
    serial="payment_id",
    parents={"rental_id": RENTALS, "customer_id": RENTERS},
    is_input=True,
    append_only=True,
    dated_by="paid_at",
    month="paid_month",
)
# Optional: rentals reference employees by id only.
STAFF = Table(
    "staff", "staff_id bigint, first_name string, last_name string", key=("staff_id",)
)

# Output tables populated by jobs.
RENTER_AUDIT = Table(
    "renter_audit",
    """audit_id bigint, change_id bigint, customer_id bigint, logged_at timestamp_ntz, action string,
    old_data string, new_data string""",
    serial="audit_id",
)
RATE_HISTORY = Table(
    "rate_history",
    """history_id bigint, change_id bigint, film_id bigint, changed_at timestamp_ntz, old_rate decimal(4,2),
    new_rate decimal(4,2)""",
    serial="history_id",
)
NOTIFICATIONS = Table(
    "notifications",
    "notification_id bigint, rental_id bigint, message string, notified_at timestamp_ntz",
    serial="notification_id",
)
MONTHLY_REPORTS = Table(
    "monthly_rental_reports",
    """report_id bigint, report_year int, report_month int, n_rentals bigint, n_lines bigint,
    revenue decimal(20,2), generated_at timestamp_ntz""",
    key=("report_year", "report_month"),
    serial="report_id",
)
FILM_ALERTS = Table(
    "film_alerts",
    "alert_id bigint, film_id bigint, message string, alerted_at timestamp_ntz",
    serial="alert_id",
)
CATEGORIES = Table(
    "categories",
    "category_id bigint, category_name string, n_rentals bigint",
    key=("category_id",),
)
STAFF_COUNTERS = Table(
    "staff_counters", "staff_id bigint, n_rentals bigint", key=("staff_id",)
)
SCHEDULE_RUNS = Table(
    "rental_schedule_runs",
    "job string, run_at timestamp_ntz, n_rows bigint, total decimal(20,2)",
)
RENTAL_MARKS = Table(
    "rental_marks",
    "rental_id bigint, customer_id bigint, mark string",
    key=("rental_id",),
)
CUSTOMER_DEBTS = Table(
    "customer_debts", "customer_id bigint, n_unpaid bigint", key=("customer_id",)
)
RENTAL_TAKINGS = Table(
    "rental_takings",
    "rental_id bigint, n_payments bigint, cents bigint",
    key=("rental_id",),
)
TOTALS_HISTORY = Table(
    "rental_totals_history",
    """change_date date, month_start date, category_id bigint, n_rentals bigint, n_lines bigint,
    revenue decimal(20,2), rentals_change bigint, lines_change bigint, revenue_change decimal(20,2)""",
)
LEDGER = Table(
    "rental_ledger",
    """rental_id bigint, month_start date, customer_id bigint, staff_id bigint, rented_at timestamp_ntz,
    returned_at timestamp_ntz, film_id bigint, store_id bigint, language_id bigint, rental_rate decimal(4,2),
    category_ids array<bigint>, n_payments bigint, revenue decimal(20,2)""",
    key=("rental_id",),
    dated_by="rented_at",
    month="month_start",
)
