from collections import Counter
from datetime import date

import pytest

from tallyhouse.plans import queries
from tallyhouse.rental.tables import (
    FILM_ALERTS,
    MONTHLY_REPORTS,
    PAYMENTS,
    RENTER_AUDIT,
)
from tallyhouse.sources.feed import ARGUMENTS_BY_CALL_TYPE, CHANGE_FEED
from tallyhouse.sources.warehouse import SourceConflict, Warehouse
from tallyhouse.university.tables import (
    DEGREES,
    DEPARTMENTS,
    ENROLMENTS,
    PERSONS,
    SUBJECTS,
)
from tests.one_by_one import deduplicate_and_sort_calls
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_file_mtimes,
    stopped,
    write_tables,
)


def test_month_start_run_resumes_at_first_incomplete_step(
    spark, tmp_path, awkward_dir, scalable_plans
):
    warehouse = Warehouse(spark, tmp_path)
    with stopped(at_publish=3):
        queries.month_start_run(spark, awkward_dir, str(tmp_path))
    pointer_before = warehouse.pointer()
    assert (pointer_before.number, pointer_before.last_run) == (
        2,
        "refresh_balances 2025-04-01 01:00:00",
    )

    assert_matches_sql(
        queries.month_start_run,
        queries.month_start_run(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
    )
    assert all(
        warehouse.pointer().tables[name] == table
        for name, table in pointer_before.tables.items()
    )
    timestamp_columns = [
        (MONTHLY_REPORTS, "generated_at"),
        (RENTER_AUDIT, "logged_at"),
        (FILM_ALERTS, "alerted_at"),
    ]
    assert [
        timestamp.hour
        for table, name in timestamp_columns
        for (timestamp,) in to_multiset(warehouse.read(table), name)
    ] == [0, 1, 2]


def run_resumed_pack(pack_job, spark, data_dir, out_dir, reports_dir):
    """Interrupt a report pack near its end, resume it, assert no files were rewritten, and return its summary."""
    with stopped(at_publish=16):
        pack_job(spark, data_dir, str(out_dir))
    mtimes_before = list_file_mtimes(reports_dir)
    assert len(list(reports_dir.glob("[a-z]*"))) == 15
    summary = sorted(to_multiset(pack_job(spark, data_dir, str(out_dir))).elements())
    assert mtimes_before.items() <= list_file_mtimes(reports_dir).items()
    assert [step for step, *_ in summary] == list(range(1, len(summary) + 1))
    return summary


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.rental_report_pack, PAYMENTS),
        (queries.university_report_pack, ENROLMENTS),
        (queries.reporting_copy, PAYMENTS),
    ],
)
def test_resume_rejects_changed_input(
    spark, tmp_path, awkward_dir, awkward_rows, job, table
):
    data_dir = write_tables(
        tmp_path / "in",
        {source_table: rows[:1] for source_table, rows in awkward_rows.items()},
    )
    with stopped(at_publish=2):
        job(spark, data_dir, str(tmp_path / "out"))
    mtimes_before = list_file_mtimes(tmp_path / "out")
    with pytest.raises(SourceConflict):
        job(spark, awkward_dir, str(tmp_path / "out"))
    with pytest.raises(SourceConflict, match=f"other {table.name};"):
        job(
            spark,
            write_tables(data_dir, {table: awkward_rows[table][1:]}),
            str(tmp_path / "out"),
        )
    assert list_file_mtimes(tmp_path / "out") == mtimes_before


def test_university_pack_keeps_empty_reports_and_accepts_optional_lookup_tables(
    spark, tmp_path
):
    subjects = [{"subject_id": 1, "degree_id": 1, "degree_name": "Física"}]
    lookup_tables = {
        DEGREES: [(1, "Física"), (2, "Artes")],
        DEPARTMENTS: [(40, "Álgebra")],
    }
    data_dir = write_tables(
        tmp_path / "in",
        {PERSONS: [], ENROLMENTS: [], SUBJECTS: subjects} | lookup_tables,
    )
    summary_df = queries.university_report_pack(
        spark, data_dir, str(tmp_path), data_dir, data_dir
    )
    assert summary_df.dtypes == [
        ("step", "int"),
        ("report", "string"),
        ("n_rows", "bigint"),
        ("total", "decimal(38,0)"),
    ]
    metrics_by_report = {name: metrics for _, name, *metrics in summary_df.collect()}
    assert (
        metrics_by_report["empty_departments"],
        metrics_by_report["departments_never_teaching"],
    ) == ([1, 40], [1, 0])
    assert metrics_by_report["student_roster"] == [0, 0]
    assert "surname1" in spark.read.parquet(str(tmp_path / "student_roster")).columns
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "subjects_per_degree"))
    ) == to_multiset([("Física", 1, 1), ("Artes", 0, 2)])
    with pytest.raises(SourceConflict, match="other departments;"):
        queries.university_report_pack(
            spark, data_dir, str(tmp_path), degrees_dir=data_dir
        )


def test_budget_day_run_purges_log_on_mondays(spark, awkward_dir):
    steps_df = queries.budget_day_run(spark, awkward_dir, run_date=date(2025, 4, 7))
    assert to_multiset(steps_df, "step", "job") == to_multiset(
        [(1, "daily_summary"), (2, "close_old_budgets"), (3, "log_purge")]
    )


def test_change_feed_run_processes_each_change_exactly_once(
    spark, tmp_path, awkward_dir, awkward_rows, scalable_plans
):
    with stopped(after=True):
        queries.change_feed_run(spark, awkward_dir, str(tmp_path))
    processed_counts = Counter()
    for change_type, _, n_calls in to_multiset(
        queries.change_feed_run(spark, awkward_dir, str(tmp_path))
    ).elements():
        processed_counts[change_type] += n_calls
    changes = deduplicate_and_sort_calls(
        awkward_rows[CHANGE_FEED], *(set(ARGUMENTS_BY_CALL_TYPE) - {"budget_get"})
    )
    assert processed_counts == Counter(call["change_type"] for call in changes)
