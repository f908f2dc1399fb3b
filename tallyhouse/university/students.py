"""Reports about students and their enrolments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import equals_normalized
from tallyhouse.operators.grouping import count_by_name, select_distinct_ids
from tallyhouse.operators.ranking import number_alphabetically
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.tables import Tables
from tallyhouse.university.people import (
    NAME_SORT_COLUMNS,
    full_name,
    is_woman,
    students,
)
from tallyhouse.university.tables import (
    ENROLMENTS,
    PERSONS,
    STANDARD_DEGREE,
    SUBJECTS,
    VALID_ENROLMENTS,
)


def student_roster(db: Tables) -> DataFrame:
    """Return all students, numbered alphabetically by surnames and first name."""
    return number_alphabetically(
        students(db).select("person_id", *NAME_SORT_COLUMNS),
        NAME_SORT_COLUMNS,
        "person_id",
    )


def student_counts(db: Tables, birth_year: int = 1999) -> DataFrame:
    """Count female students and students born in ``birth_year``."""
    return students(db).agg(
        F.count_if(is_woman()).alias("n_women"),
        F.count_if(F.year("birth_date") == birth_year).alias(f"n_born_{birth_year}"),
    )


def youngest_student(db: Tables) -> DataFrame:
    """Return the personal details of the student with the latest birth date."""
    student_details = students(db).drop(
        "on_faculty", "department_id", "department_name"
    )
    return student_details.orderBy(F.desc("birth_date"), "person_id").limit(1)


def student_transcripts(db: Tables, tax_id: str | None = None) -> DataFrame:
    """Return the subject and school year of each enrolment for ``tax_id``, or for all non-null tax ids if omitted."""
    tax_id_filter = (
        F.col("tax_id").isNotNull()
        if tax_id is None
        else equals_normalized("tax_id", tax_id)
    )
    persons = db.read(PERSONS).filter(tax_id_filter).select("person_id", "tax_id")
    subjects = db.read(SUBJECTS).select("subject_id", "subject_name")
    transcripts = _enrich_enrolments(
        db.read(ENROLMENTS).dropna(subset=["start_year"]), persons, subjects
    )
    return transcripts.select(
        "person_id", "tax_id", "subject_name", "start_year", "end_year"
    )


def women_enrolled_in_degree(db: Tables, degree: str = STANDARD_DEGREE) -> DataFrame:
    """Return women who have ever enrolled in a subject of the given degree."""
    subjects = (
        db.read(SUBJECTS)
        .filter(equals_normalized("degree_name", degree))
        .select("subject_id")
    )
    enrolments = db.read(ENROLMENTS).select("student_id", "subject_id")
    enrolments = skew_aware_join(
        enrolments, subjects, "subject_id", "left_semi", selective=True
    )
    return _enrolled_women(db, enrolments).select("person_id", full_name())


def women_enrolled_in_year(
    db: Tables, start_year: int, subject: str | None = None
) -> DataFrame:
    """Return women's enrolments in the given school year, optionally filtered by subject name."""
    subjects = db.read(SUBJECTS).select("subject_id", "subject_name")
    if subject is not None:
        subjects = subjects.filter(equals_normalized("subject_name", subject))
    women = db.read(PERSONS).filter(is_woman()).select("person_id", full_name())
    enrolments = (
        db.read(ENROLMENTS)
        .filter(F.col("start_year") == start_year)
        .select("student_id", "subject_id")
    )
    return _enrich_enrolments(enrolments, women, subjects).select(
        "person_id", "full_name", "subject_name"
    )


def enrolled_women_names(db: Tables) -> DataFrame:
    """Count women with at least one enrolment, grouped by first name."""
    return count_by_name(
        _enrolled_women(db, db.read(ENROLMENTS)), "first_name", "n_women"
    )


def enrolment_validation_results(db: Tables) -> DataFrame:
    """Return the row count and constraint violation (or ``'ok'``) for each loaded or quarantined enrolment key."""
    enrolments = db.read(VALID_ENROLMENTS).unionByName(
        db.read(VALID_ENROLMENTS.quarantine), allowMissingColumns=True
    )
    return enrolments.groupBy(*VALID_ENROLMENTS.key).agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.max("violation"), F.lit("ok")).alias("verdict"),
    )


def _enrich_enrolments(
    enrolments: DataFrame, persons: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Join enrolments to persons and subjects. Either join key may be skewed."""
    enrolments = enrolments.withColumnRenamed("student_id", "person_id")
    return skew_aware_join(
        skew_aware_join(enrolments, persons, "person_id"),
        subjects,
        "subject_id",
        like=enrolments,
    )


def _enrolled_women(db: Tables, enrolments: DataFrame) -> DataFrame:
    enrolled_ids = select_distinct_ids(enrolments, "student_id", "person_id")
    return (
        db.read(PERSONS).filter(is_woman()).join(enrolled_ids, "person_id", "left_semi")
    )
