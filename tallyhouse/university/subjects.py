"""Reports about subjects and degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import count_by_name, select_distinct_ids
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.tables import Tables
from tallyhouse.university.people import teachers
from tallyhouse.university.tables import ENROLMENTS, STANDARD_DEGREE_ID, SUBJECTS


def subjects_in_term(
    db: Tables, degree_id: int = STANDARD_DEGREE_ID, term: int = 1, study_year: int = 3
) -> DataFrame:
    """Return the subjects for the given degree and term, flagging those in ``study_year``."""
    subjects = db.read(SUBJECTS).filter(
        (F.col("degree_id") == degree_id) & (F.col("term") == term)
    )
    in_year = F.col("study_year").eqNullSafe(study_year).alias("in_year")
    return subjects.select("subject_id", "subject_name", "study_year", in_year)


def subjects_per_degree(db: Tables, degrees: DataFrame | None = None) -> DataFrame:
    """Rank degree names by subject count, descending. Degrees with the same name are grouped together.

    If ``degrees`` is provided, degrees with no subjects are also included.
    """
    counts = count_by_name(
        db.read(SUBJECTS).dropna(subset=["degree_id"]),
        "degree_name",
        "n_subjects",
        degrees,
    )
    return number_rows(counts, [F.desc("n_subjects"), "degree_name"])


def unstaffed_subjects(db: Tables) -> DataFrame:
    """Return subjects whose teacher is null, unknown or not on the faculty."""
    return skew_aware_join(
        _read_subject_assignments(db), _select_teachers(db), "teacher_id", "left_anti"
    ).drop("teacher_id")


def never_taught_subjects(db: Tables) -> DataFrame:
    """Return subjects with no enrolments, joined to their teacher's department."""
    subjects = _read_subject_assignments(db)
    untaught_subjects = subjects.join(
        select_distinct_ids(db.read(ENROLMENTS), "subject_id"),
        "subject_id",
        "left_anti",
    )
    faculty = _select_teachers(db, "department_id", "department_name").dropna(
        subset=["department_id"]
    )
    return skew_aware_join(
        untaught_subjects, faculty, "teacher_id", like=subjects
    ).drop("teacher_id")


def _read_subject_assignments(db: Tables) -> DataFrame:
    return db.read(SUBJECTS).select("subject_id", "subject_name", "teacher_id")


def _select_teachers(db: Tables, *extra_columns: str) -> DataFrame:
    return teachers(db).select(F.col("person_id").alias("teacher_id"), *extra_columns)
