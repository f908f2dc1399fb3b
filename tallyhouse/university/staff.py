"""Reports about teachers and departments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text, equals_normalized
from tallyhouse.operators.grouping import (
    count_by_name,
    select_distinct_ids,
    union_by_name,
)
from tallyhouse.operators.ranking import number_alphabetically, number_rows
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.tables import Tables
from tallyhouse.university.people import (
    NAME_COLUMNS,
    NAME_SORT_COLUMNS,
    full_name,
    teachers,
)
from tallyhouse.university.tables import ENROLMENTS, PERSONS, PROFESSOR, SUBJECTS


def teachers_without_phone(
    db: Tables, tax_suffix: str = "K", kind: str | None = PROFESSOR
) -> DataFrame:
    """Return professors (or all people if ``kind=None``) with no phone whose tax id ends with ``tax_suffix``."""
    persons = (
        db.read(PERSONS)
        if kind is None
        else db.read(PERSONS).filter(equals_normalized("kind", kind))
    )
    has_suffix = normalize_text("tax_id").endswith(normalize_text(F.lit(tax_suffix)))
    return persons.filter(F.col("phone").isNull() & has_suffix).select(
        "person_id", full_name()
    )


def teacher_directory(db: Tables) -> DataFrame:
    """Return all teachers with their department, if any, numbered alphabetically by department and name."""
    department_name = F.when(_has_department(), F.col("department_name")).alias(
        "department_name"
    )
    faculty = teachers(db).select("person_id", department_name, *NAME_SORT_COLUMNS)
    return number_alphabetically(
        faculty, ["department_name", *NAME_SORT_COLUMNS], "person_id"
    )


def teacher_departments(db: Tables) -> DataFrame:
    """Return teachers who belong to a department, numbered alphabetically by teacher name."""
    faculty = (
        teachers(db)
        .filter(_has_department())
        .select("person_id", *NAME_SORT_COLUMNS, "department_name")
    )
    return number_alphabetically(faculty, NAME_SORT_COLUMNS, "person_id")


def department_staff(db: Tables, departments: DataFrame | None = None) -> DataFrame:
    """Return one row per department and teacher, numbered alphabetically by both.

    Covers every department in the persons table or in ``departments``. An unstaffed department appears once,
    with null teacher columns.
    """
    departments = _aggregate_departments(db.read(PERSONS), departments)
    faculty = teachers(db).select("department_id", "person_id", *NAME_SORT_COLUMNS)
    staffed = skew_aware_join(faculty, departments, "department_id")
    roster = staffed.unionByName(
        departments.filter(F.col("n_teachers") == 0), allowMissingColumns=True
    )
    roster = roster.select(
        "department_id", "department_name", "person_id", *NAME_SORT_COLUMNS
    )
    return number_alphabetically(
        roster, ["department_name", *NAME_SORT_COLUMNS], "department_id", "person_id"
    )


def people_without_department(db: Tables) -> DataFrame:
    """Return people with no current department, flagging professors and faculty members."""
    is_professor = F.coalesce(equals_normalized("kind", PROFESSOR), F.lit(False)).alias(
        "is_professor"
    )
    unassigned = db.read(PERSONS).filter(~(F.col("on_faculty") & _has_department()))
    return unassigned.select("person_id", full_name(), "on_faculty", is_professor)


def people_not_teaching(db: Tables) -> DataFrame:
    """Return people who are not on the faculty."""
    return (
        db.read(PERSONS).filter(~F.col("on_faculty")).select("person_id", full_name())
    )


def idle_teachers(db: Tables, in_department: bool = False) -> DataFrame:
    """Return teachers with no assigned subject, limited to department members if ``in_department`` is set."""
    candidates = (
        teachers(db).filter(_has_department()) if in_department else teachers(db)
    )
    idle = candidates.join(_teacher_ids(db.read(SUBJECTS)), "person_id", "left_anti")
    return idle.select("person_id", *NAME_COLUMNS, "department_id", "department_name")


def teaching_load(db: Tables) -> DataFrame:
    """Rank all teachers by subject count, descending."""
    subject_counts = (
        db.read(SUBJECTS)
        .groupBy(F.col("teacher_id").alias("person_id"))
        .agg(F.count("*").alias("n_subjects"))
    )
    teacher_loads = (
        teachers(db)
        .select("person_id", *NAME_COLUMNS)
        .join(subject_counts, "person_id", "left")
        .fillna(0, "n_subjects")
    )
    return number_rows(teacher_loads, [F.desc("n_subjects"), "person_id"])


def teachers_per_department(db: Tables) -> DataFrame:
    """Rank department names by teacher count, descending. Departments with the same name are grouped together."""
    counts = count_by_name(
        teachers(db).filter(_has_department()), "department_name", "n_teachers"
    )
    return number_rows(counts, [F.desc("n_teachers"), "department_name"])


def empty_departments(db: Tables, departments: DataFrame | None = None) -> DataFrame:
    """Return departments referenced only by former teachers, plus any unreferenced ones in ``departments``."""
    return (
        _aggregate_departments(db.read(PERSONS), departments)
        .filter(F.col("n_teachers") == 0)
        .drop("n_teachers")
    )


def departments_never_teaching(
    db: Tables, departments: DataFrame | None = None
) -> DataFrame:
    """Return departments in which no teacher is assigned to a subject with enrolments.

    Includes entries in ``departments`` that no person references.
    """
    taught_subjects = db.read(SUBJECTS).join(
        select_distinct_ids(db.read(ENROLMENTS), "subject_id"),
        "subject_id",
        "left_semi",
    )
    return (
        _count_idle_teachers(db, taught_subjects, departments)
        .filter(F.col("n_idle") == F.col("n_teachers"))
        .drop("n_idle")
    )


def underused_departments(
    db: Tables, departments: DataFrame | None = None
) -> DataFrame:
    """Return departments that are unstaffed or have teachers with no assigned subject (counted in ``n_idle``).

    Covers every department in the persons table or in ``departments``.
    """
    department_counts = _count_idle_teachers(db, db.read(SUBJECTS), departments)
    return department_counts.filter((F.col("n_idle") > 0) | (F.col("n_teachers") == 0))


def _has_department() -> Column:
    return F.col("department_id").isNotNull()


def _teacher_ids(subjects: DataFrame) -> DataFrame:
    return select_distinct_ids(subjects, "teacher_id", "person_id")


def _aggregate_departments(
    persons: DataFrame, departments: DataFrame | None, *extra_aggs: Column
) -> DataFrame:
    """Return each department in either input with its minimum name, ``n_teachers`` and any ``extra_aggs``."""
    if departments is not None:
        persons = union_by_name(
            persons, departments.select("department_id", "department_name")
        )
    by_department = persons.filter(_has_department()).groupBy("department_id")
    department_name = F.min("department_name").alias("department_name")
    return by_department.agg(
        department_name, F.count_if("on_faculty").alias("n_teachers"), *extra_aggs
    )


def _count_idle_teachers(
    db: Tables, subjects: DataFrame, departments: DataFrame | None
) -> DataFrame:
    """Return each department with ``n_idle``, the number of its teachers not assigned to any of ``subjects``."""
    assigned_teachers = _teacher_ids(subjects).withColumn("busy", F.lit(True))
    n_idle = F.count_if(F.col("on_faculty") & F.col("busy").isNull()).alias("n_idle")
    return _aggregate_departments(
        db.read(PERSONS).join(assigned_teachers, "person_id", "left"),
        departments,
        n_idle,
    )
