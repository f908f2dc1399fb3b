"""Compare the output tables of the rental call jobs with the result of applying the calls sequentially."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.rental import intake, queries, tables, updates
from tallyhouse.rental.tables import FILMS, PAYMENTS, RENTALS, RENTERS, STAFF_COUNTERS
from tallyhouse.sources.feed import (
    CALL_QUARANTINE,
    CHANGE_FEED,
    RejectedCall,
    read_journal,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.one_by_one import (
    RENTAL_CALL_TYPES,
    RentalDesk,
    deduplicate_and_sort_calls,
    overlapping_batches,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    calls,
    make_dataframe,
    stopped,
    write_tables,
)


@pytest.fixture
def run_twice(spark, tmp_path, awkward_dir, awkward_rows):
    """Run a job on an initial batch of calls, interrupt it right after it publishes, and restart it on all calls."""

    def run(job):
        initial_batch, full_batch = overlapping_batches(awkward_rows[CHANGE_FEED])
        with stopped(after=True):
            job(
                Warehouse(spark, tmp_path, awkward_dir),
                make_dataframe(spark, CHANGE_FEED, initial_batch),
            )
        job(
            Warehouse(spark, tmp_path, awkward_dir),
            make_dataframe(spark, CHANGE_FEED, full_batch),
        )
        return Warehouse(spark, tmp_path)

    return run


def assert_audit_trail(warehouse, table, entry_point, data_dir):
    """Assert that the audit trail matches a single uninterrupted run and has unique, non-null IDs."""
    assert_matches_sql(entry_point, warehouse.read(table).drop(table.serial), data_dir)
    id_counts = to_multiset(warehouse.read(table), table.serial)
    assert set(id_counts.values()) == {1} and (None,) not in id_counts


@pytest.mark.parametrize(
    ("job", "types"),
    [
        (intake.take_in_rentals, RENTAL_CALL_TYPES[:1]),
        (intake.replay_rentals, RENTAL_CALL_TYPES[:2]),
        (intake.replay_calls, RENTAL_CALL_TYPES),
    ],
)
def test_rentals_are_processed_appended_and_counted_exactly_once(
    run_twice, awkward_rows, job, types
):
    warehouse = run_twice(job)
    reference = RentalDesk(awkward_rows[RENTALS], awkward_rows[PAYMENTS]).apply(
        deduplicate_and_sort_calls(awkward_rows[CHANGE_FEED], *types)
    )
    outcome_counts = Counter(reference.outcomes.values())
    assert set(outcome_counts) >= {"accepted", "owes", "bad_key"}

    assert to_multiset(
        read_journal(warehouse, *types), "change_id", "outcome"
    ) == to_multiset(reference.outcomes.items())
    assert to_multiset(warehouse.read(RENTALS)) == to_multiset(
        reference.rentals.values(), *RENTALS.schema.names
    )
    assert to_multiset(warehouse.read(tables.CUSTOMER_DEBTS)) == to_multiset(
        reference.debts().items()
    )
    assert to_multiset(warehouse.read(STAFF_COUNTERS)) == to_multiset(
        reference.counters.items()
    )
    assert to_multiset(
        warehouse.read(tables.NOTIFICATIONS), "rental_id", "notified_at"
    ) == to_multiset(reference.notifications)
    rejected_ids = [
        (change_id,)
        for change_id, outcome in reference.outcomes.items()
        if outcome in ("owes", "bad_key")
    ]
    assert to_multiset(warehouse.read(CALL_QUARANTINE), "change_id") == to_multiset(
        rejected_ids
    )
    assert (
        len(to_multiset(warehouse.read(PAYMENTS), "payment_id"))
        == len(awkward_rows[PAYMENTS]) + outcome_counts["booked"]
    )


def test_replay_matches_reference_model_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    feed, rentals, payments = (
        pq.read_table(data_dir / f"{table.name}.parquet").to_pylist()
        for table in (CHANGE_FEED, RENTALS, PAYMENTS)
    )
    reference = RentalDesk(rentals, payments).apply(
        deduplicate_and_sort_calls(feed, *RENTAL_CALL_TYPES)
    )
    assert to_multiset(
        queries.rental_call_replay(spark, str(data_dir)), "change_id", "outcome"
    ) == to_multiset(reference.outcomes.items())

    reference = RentalDesk(rentals, payments).apply(
        deduplicate_and_sort_calls(feed, "rental_insert", "payment_insert")
    )
    expected = [
        (change_id, outcome)
        for change_id, outcome in reference.outcomes.items()
        if outcome != "booked"
    ]
    assert to_multiset(
        queries.rental_guard_replay(spark, str(data_dir)), "change_id", "outcome"
    ) == to_multiset(expected)


def test_delete_unblocks_customer_only_if_rental_exists(spark, tmp_path):
    scenario = [
        ("rental_insert", 2, "owes"),
        ("rental_delete", 2, "not_found"),
        ("rental_delete", 3, "not_found"),
        ("rental_delete", 1, "deleted"),
        ("rental_insert", 1, "bad_key"),
        ("rental_insert", 3, "accepted"),
        ("rental_insert", 4, "owes"),
        ("rental_delete", 3, "deleted"),
        ("rental_delete", 3, "not_found"),
        ("rental_insert", 5, "accepted"),
    ]
    feed = calls(
        *(
            (change_type, {"rental_id": rental_id, "customer_id": 7})
            for change_type, rental_id, _ in scenario
        )
    )
    data_dir = write_tables(
        tmp_path,
        {
            CHANGE_FEED: feed,
            RENTALS: [{"rental_id": 1, "customer_id": 7}],
            PAYMENTS: [],
        },
    )
    outcomes_df = queries.rental_call_replay(spark, data_dir, str(tmp_path / "out"))
    assert [row[1:] for row in sorted(to_multiset(outcomes_df).elements())] == scenario
    assert to_multiset(
        Warehouse(spark, tmp_path / "out").read(RENTALS), "rental_id"
    ) == to_multiset([(5,)])


def test_replay_handles_long_dependency_chain_for_one_customer(
    spark, tmp_path, as_if_large
):
    # Each rental is paid only after the next is requested, so every outcome depends on the previous one.
    requests = []
    for rental_id in range(3000):
        requests.append(("rental_insert", {"rental_id": rental_id, "customer_id": 1}))
        requests.append(("payment_insert", {"rental_id": rental_id - 1}))
    data_dir = write_tables(
        tmp_path, {CHANGE_FEED: calls(*requests), RENTALS: [], PAYMENTS: []}
    )
    result_df = queries.rental_guard_replay(spark, data_dir)
    assert to_multiset(result_df, "rental_id", "outcome") == to_multiset(
        [(n, "owes" if n % 2 else "accepted") for n in range(3000)]
    )


@pytest.mark.parametrize("job", [intake.take_in_rentals, updates.update_film_rates])
def test_strict_mode_writes_nothing_if_a_call_is_rejected(
    spark, tmp_path, awkward_dir, awkward_rows, job
):
    with pytest.raises(RejectedCall):
        job(
            Warehouse(spark, tmp_path, awkward_dir),
            make_dataframe(spark, CHANGE_FEED, awkward_rows[CHANGE_FEED]),
            strict=True,
        )
    assert not list(Path(tmp_path).iterdir())


def test_update_renters_applies_latest_update(run_twice, awkward_rows, awkward_dir):
    warehouse = run_twice(updates.update_renters)
    renters = {renter["customer_id"]: dict(renter) for renter in awkward_rows[RENTERS]}
    for call in deduplicate_and_sort_calls(awkward_rows[CHANGE_FEED], "renter_update"):
        renters.get(call["customer_id"], {}).update(
            {name: call[name] for name in updates.CONTACT_COLUMNS}
        )
    assert to_multiset(warehouse.read(RENTERS)) == to_multiset(renters.values())
    assert_audit_trail(
        warehouse, tables.RENTER_AUDIT, queries.renter_update_audit, awkward_dir
    )


def test_update_film_rates_applies_latest_in_range_rate(
    run_twice, awkward_rows, awkward_dir
):
    warehouse = run_twice(updates.update_film_rates)
    films = {film["film_id"]: dict(film) for film in awkward_rows[FILMS]}
    rejected_ids = []
    for call in deduplicate_and_sort_calls(awkward_rows[CHANGE_FEED], "film_update"):
        if call["film_id"] in films and abs(call["amount"] or 0) >= 100:
            rejected_ids.append((call["change_id"],))
        elif call["film_id"] in films:
            films[call["film_id"]]["rental_rate"] = call["amount"]
    assert to_multiset(warehouse.read(FILMS)) == to_multiset(films.values())
    assert to_multiset(warehouse.read(CALL_QUARANTINE), "change_id") == to_multiset(
        rejected_ids
    )
    assert_audit_trail(
        warehouse, tables.RATE_HISTORY, queries.film_rate_history, awkward_dir
    )


def test_delete_rentals_removes_rows_and_notifies_exactly_once(
    run_twice, awkward_rows, awkward_dir
):
    warehouse = run_twice(intake.delete_rentals)
    ids_to_delete = {
        call["rental_id"]
        for call in deduplicate_and_sort_calls(
            awkward_rows[CHANGE_FEED], "rental_delete"
        )
    }
    assert to_multiset(warehouse.read(RENTALS)) == to_multiset(
        [row for row in awkward_rows[RENTALS] if row["rental_id"] not in ids_to_delete]
    )
    assert_audit_trail(
        warehouse, tables.NOTIFICATIONS, queries.rental_delete_notify, awkward_dir
    )
