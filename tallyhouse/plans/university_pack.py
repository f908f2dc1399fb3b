"""The eighteen standard university reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_by_name
from tallyhouse.sources.results import Reports, write_reports
from tallyhouse.sources.tables import Tables
from tallyhouse.university import staff, students, subjects

# A report's control total is the sum of the first of these columns present in its schema.
CONTROL_COLUMNS = (
    "n_subjects",
    "n_teachers",
    "n_women",
    "person_id",
    "subject_id",
    "department_id",
)


def standard_reports(
    db: Tables, degrees: DataFrame | None = None, departments: DataFrame | None = None
) -> Reports:
    """Return the report builders in pack order. ``degrees`` and ``departments`` add otherwise unreferenced entries."""
    reports = [
        partial(students.student_roster, db),
        partial(staff.teachers_without_phone, db),
        partial(subjects.subjects_in_term, db),
        partial(students.women_enrolled_in_degree, db),
        partial(students.student_transcripts, db),
        partial(staff.teacher_directory, db),
        partial(staff.people_without_department, db),
        partial(staff.empty_departments, db, departments),
        partial(staff.idle_teachers, db),
        partial(subjects.unstaffed_subjects, db),
        partial(subjects.never_taught_subjects, db),
        partial(students.enrolled_women_names, db),
        partial(students.student_counts, db),
        partial(staff.teachers_per_department, db),
        partial(subjects.subjects_per_degree, db, degrees),
        partial(staff.teaching_load, db),
        partial(students.youngest_student, db),
        partial(staff.departments_never_teaching, db, departments),
    ]
    return {report.func.__name__: report for report in reports}


def write_university_pack(
    spark: SparkSession, reports: Reports, out_dir: str
) -> DataFrame:
    """Write missing reports to ``<out_dir>/<report>`` and return each saved report's row count and control total."""
    summaries = []
    for step, (name, df) in enumerate(
        write_reports(spark, out_dir, reports).items(), start=1
    ):
        control_col = F.col(
            next(column for column in CONTROL_COLUMNS if column in df.columns)
        ).cast("decimal(38,0)")
        agg_exprs = F.count("*").alias("n_rows"), F.zeroifnull(
            F.sum(control_col)
        ).alias("total")
        summaries.append(
            df.agg(F.lit(step).alias("step"), F.lit(name).alias("report"), *agg_exprs)
        )
    return union_by_name(*summaries)
