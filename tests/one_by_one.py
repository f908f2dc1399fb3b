"""The effect of calls when they are applied one at a time, in plain Python, to compare the jobs with."""

from collections import Counter

RENTAL_CALL_TYPES = ("rental_insert", "payment_insert", "rental_delete")


def deduplicate_and_sort_calls(feed, *types):
    once = {call["change_id"]: call for call in feed if call["change_type"] in types}
    return sorted(
        once.values(), key=lambda call: (call["changed_at"], call["change_id"])
    )


def overlapping_batches(feed):
    """The earlier half of the calls, and then all of them again."""
    middle = sorted(call["changed_at"] for call in feed)[len(feed) // 2]
    return [call for call in feed if call["changed_at"] < middle], feed


class RentalDesk:
    def __init__(self, rentals, payments):
        self.paid = {payment["rental_id"] for payment in payments}
        self.rentals = {rental["rental_id"]: rental for rental in rentals}
        self.unpaid = {
            key: rental["customer_id"]
            for key, rental in self.rentals.items()
            if key not in self.paid
        }
        self.used_ids = set(self.rentals) | {None}
        self.counters = Counter()
        self.outcomes = {}
        self.notifications = []
        self.owed_before = {}

    def debts(self):
        return Counter(
            customer for customer in self.unpaid.values() if customer is not None
        )

    def apply(self, calls):
        for call in calls:
            self.outcomes[call["change_id"]] = getattr(self, call["change_type"])(call)
        return self

    def payment_insert(self, call):
        self.paid.add(call["rental_id"])
        self.unpaid.pop(call["rental_id"], None)
        return "booked"

    def rental_delete(self, call):
        if self.rentals.pop(call["rental_id"], None) is None:
            return "not_found"
        self.unpaid.pop(call["rental_id"], None)
        self.notifications.append((call["rental_id"], call["changed_at"]))
        return "deleted"

    def rental_insert(self, call):
        key = call["rental_id"]
        customer = call["customer_id"]
        self.owed_before[call["change_id"]] = self.debts()[customer]
        if key in self.used_ids:
            return "bad_key"
        self.used_ids.add(key)
        if customer is not None and customer in self.unpaid.values():
            return "owes"
        self.rentals[key] = call | {
            "rented_at": call["changed_at"],
            "returned_at": None,
        }
        if key not in self.paid:
            self.unpaid[key] = customer
        if call["staff_id"] is not None:
            self.counters[call["staff_id"]] += 1
        return "accepted"


class BudgetReferenceModel:
    def __init__(self, budgets, expenses):
        self.budgets = {budget["budget_id"]: dict(budget) for budget in budgets}
        self.expenses = list(expenses)
        self.inserted = []
        self.log = []
        self.rejected = []

    def apply(self, calls):
        for call in calls:
            if (
                getattr(self, call["change_type"])(
                    call, self.budgets.get(call.get("budget_id"))
                )
                == "rejected"
            ):
                self.rejected.append((call["change_id"],))
        return self

    def budget_insert(self, call, _):
        if len(call["budget_name"] or "") > 100 or (call["amount"] or 0) < 0:
            return "rejected"
        return self.inserted.append(call | {"budget_status": None})

    def budget_update(self, call, budget):
        if len(call["budget_name"] or "") > 100:
            return "rejected"
        return budget and self._set(
            call, budget, budget_name=call["budget_name"], amount=call["amount"]
        )

    def expense_insert(self, call, budget):
        self.expenses.append(call | {"spent_at": call["changed_at"]})
        if budget:
            amounts = budget["amount"], call["amount"]
            self._set(
                call,
                budget,
                amount=None if None in amounts else amounts[0] - amounts[1],
            )

    def budget_delete(self, call, budget):
        if budget and any(
            expense["budget_id"] == call["budget_id"] for expense in self.expenses
        ):
            return "rejected"
        return self.budgets.pop(call["budget_id"], None)

    def _set(self, call, budget, **values):
        budget.update(values)
        self.log.append((call["budget_id"], "ACTUALIZADO", call["changed_at"]))
