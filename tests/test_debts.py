"""Check that the guard's debt state stays correct despite late calls and external writes to rentals and payments."""

import logging
import random
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyhouse import messages
from tallyhouse.rental import debts, queries
from tallyhouse.rental.tables import CUSTOMER_DEBTS, PAYMENTS, RENTAL_MARKS, RENTALS
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import guard
from tallyhouse.streaming.queries import stream_rental_guard
from tests.one_by_one import RENTAL_CALL_TYPES, RentalDesk, deduplicate_and_sort_calls
from tests.support import to_multiset, calls, make_dataframe, to_arrow, write_tables


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write source tables where customers 1 to 4 each have one unpaid rental, with rental_id equal to customer_id."""
    rentals = [{"rental_id": key, "customer_id": key} for key in (1, 2, 3, 4)]
    return write_tables(
        tmp_path / "in",
        {RENTALS: rentals, PAYMENTS: [{"payment_id": 0, "rental_id": 9}]},
    )


@pytest.fixture
def warehouse(spark, tmp_path, data_dir):
    return Warehouse(spark, tmp_path / "out", data_dir)


@pytest.fixture
def debtors(spark, warehouse, data_dir):
    """Provide a function that runs the guard on a new call that affects no debts and returns the debtors' ids."""
    change_ids = count(100)

    def run_guard():
        change_id = next(change_ids)
        write_tables(
            data_dir,
            {
                CHANGE_FEED: calls(
                    ("rental_insert", {"rental_id": change_id}), first_id=change_id
                )
            },
        )
        return {
            customer_id
            for customer_id, _ in to_multiset(
                queries.rental_open_debts(spark, data_dir, warehouse.root)
            )
        }

    return run_guard


def test_exported_payments_and_delete_job_settle_debts_without_full_recompute(
    spark, warehouse, data_dir, debtors, monkeypatch
):
    assert debtors() == {1, 2, 3, 4}
    monkeypatch.delattr(debts, "derive_marks")
    write_tables(
        data_dir,
        {
            PAYMENTS: [
                {"payment_id": 1, "rental_id": 1},
                {"payment_id": 2, "rental_id": 8},
            ]
        },
    )
    assert debtors() == {2, 3, 4}

    write_tables(data_dir, {CHANGE_FEED: calls(("rental_delete", {"rental_id": 2}))})
    queries.rental_delete_notify(spark, data_dir, warehouse.root)
    assert to_multiset(warehouse.read(CUSTOMER_DEBTS)) == to_multiset([(3, 1), (4, 1)])
    expected_marks = [
        (2, "retired"),
        (3, "unpaid"),
        (4, "unpaid"),
        (8, "prepaid"),
        (9, "prepaid"),
    ]
    assert to_multiset(
        warehouse.read(RENTAL_MARKS).filter("rental_id < 100"), "rental_id", "mark"
    ) == to_multiset(expected_marks)


def test_out_of_band_changes_trigger_full_recompute(
    spark, tmp_path, warehouse, debtors, caplog
):
    assert debtors() == {1, 2, 3, 4}
    transaction = warehouse.begin()
    transaction.merge(
        RENTALS, make_dataframe(spark, RENTALS, [{"rental_id": 1, "customer_id": 5}])
    )
    transaction.publish()
    assert debtors() == {2, 3, 4, 5}

    corrected_payments = to_arrow(PAYMENTS, [{"payment_id": 0, "rental_id": 2}])
    pq.write_table(
        corrected_payments, tmp_path / "in" / "payments.parquet" / "part-0.parquet"
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        assert debtors() == {3, 4, 5}
    assert "from all of payments" in caplog.text


def test_full_recompute_keeps_rejected_and_deleted_ids_reserved(
    spark, warehouse, data_dir
):
    def replay_requests(*requests, first_id):
        write_tables(data_dir, {CHANGE_FEED: calls(*requests, first_id=first_id)})
        return [
            outcome
            for *_, outcome in sorted(
                to_multiset(queries.rental_call_replay(spark, data_dir, warehouse.root))
            )
        ]

    replay_requests(
        ("rental_insert", {"rental_id": 7, "customer_id": 1}),
        ("rental_delete", {"rental_id": 2}),
        first_id=1,
    )
    transaction = warehouse.begin()
    transaction.append(RENTALS, make_dataframe(spark, RENTALS, [{"rental_id": 50}]))
    transaction.publish()
    second_batch = [("rental_insert", {"rental_id": key}) for key in (7, 2, 50, 51)]
    assert replay_requests(*second_batch, first_id=3) == [
        "owes",
        "deleted",
        "bad_key",
        "bad_key",
        "bad_key",
        "accepted",
    ]


def assert_matches_reference_model(warehouse, rentals, payments, feed):
    model = RentalDesk(rentals, payments).apply(
        deduplicate_and_sort_calls(feed, *RENTAL_CALL_TYPES)
    )
    decisions = [
        (change_id, n_unpaid, model.outcomes[change_id])
        for change_id, n_unpaid in model.owed_before.items()
    ]
    errors = {"owes": messages.CUSTOMER_HAS_BALANCE_DUE, "bad_key": messages.BAD_KEY}
    columns = "change_id", "n_unpaid", "outcome"
    assert to_multiset(warehouse.read(guard.ACCEPTED_RENTALS), *columns) == to_multiset(
        row for row in decisions if row[2] == "accepted"
    )
    expected_rejected = [
        (*row, errors[row[2]]) for row in decisions if row[2] in errors
    ]
    assert to_multiset(
        warehouse.read(guard.REFUSED_RENTALS), *columns, "error"
    ) == to_multiset(expected_rejected)
    assert to_multiset(warehouse.read(guard.UNPAID_COUNTS)) == to_multiset(
        model.debts().items()
    )
    expected_unpaid = [
        (customer_id, rental_id)
        for rental_id, customer_id in model.unpaid.items()
        if customer_id is not None
    ]
    assert to_multiset(guard.unpaid_rentals(warehouse)) == to_multiset(expected_unpaid)


def make_call(day, kind, rental_id, customer_id=None):
    arguments = {"rental_id": rental_id, "customer_id": customer_id, "staff_id": None}
    return {
        "change_id": day,
        "changed_at": datetime(2025, 5, 1) + timedelta(day),
        "change_type": kind,
    } | arguments


def test_late_arriving_calls_revise_streaming_decisions(spark, warehouse, data_dir):
    batches = [
        [make_call(0, "heartbeat", None)],
        [
            make_call(20, "rental_insert", 10, 1),
            make_call(30, "rental_insert", 11, 1),
            make_call(40, "rental_insert", 12, 7),
        ],
        # The payment clears customer 1's debt, so rental 10 is accepted. The delete precedes any insert of rental 12.
        [
            make_call(10, "payment_insert", 1),
            make_call(35, "rental_delete", 12),
            make_call(50, "rental_insert", 13, 7),
        ],
        # Late inserts show that customer 8 used ids 10 and 12 first, which clears the debts of customers 1 and 7.
        [
            make_call(15, "rental_insert", 10, 8),
            make_call(5, "rental_insert", 12, 8),
            make_call(45, "rental_insert", 14, 8),
        ],
    ]
    rentals = pq.read_table(f"{data_dir}/rentals.parquet").to_pylist()
    received_calls = []
    for batch, expected_accepted in zip(
        batches, [set(), {40}, {20, 40}, {5, 30, 45, 50}]
    ):
        received_calls += batch
        result_df = stream_rental_guard(
            spark, write_tables(data_dir, {CHANGE_FEED: batch}), warehouse.root
        )
        assert {
            key
            for (key,) in to_multiset(
                result_df.filter("outcome = 'accepted'"), "change_id"
            )
        } == expected_accepted
        assert_matches_reference_model(warehouse, rentals, [], received_calls)

    payments = [{"payment_id": 1, "rental_id": 12}]
    stream_rental_guard(
        spark,
        write_tables(data_dir, {PAYMENTS: payments, CHANGE_FEED: received_calls[:1]}),
        warehouse.root,
    )
    assert_matches_reference_model(warehouse, rentals, payments, received_calls)


@pytest.mark.parametrize("seed", [1, 2])
def test_streaming_tables_match_reference_model_after_each_out_of_order_batch(
    spark, tmp_path, request, awkward_rows, seed
):
    if seed == 2:
        request.getfixturevalue("as_if_large")
    rng = random.Random(seed)
    rentals = awkward_rows[RENTALS]
    payments = awkward_rows[PAYMENTS]
    feed = sorted(
        awkward_rows[CHANGE_FEED],
        key=lambda call: call["changed_at"] + timedelta(rng.choice([0, 0, 3, 9])),
    )
    data_dir = write_tables(tmp_path / "in", {RENTALS: rentals, PAYMENTS: payments})
    batch_size = len(feed) // 4 + 1
    for end in range(batch_size, len(feed) + batch_size, batch_size):
        stream_rental_guard(
            spark,
            write_tables(data_dir, {CHANGE_FEED: feed[end - batch_size : end]}),
            str(tmp_path / "out"),
        )
        assert_matches_reference_model(
            Warehouse(spark, tmp_path / "out"), rentals, payments, feed[:end]
        )
