"""Entry points for the university domain. Each takes a Spark session and the directory containing the tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.loading import load_rows
from tallyhouse.sources.tables import FolderSource, read_optional_table
from tallyhouse.sources.warehouse import open_tables, open_warehouse
from tallyhouse.university import staff, students, subjects
from tallyhouse.university.tables import (
    DEGREES,
    DEPARTMENTS,
    ENROLMENTS,
    STANDARD_DEGREE,
    STANDARD_DEGREE_ID,
    SUBJECTS,
    VALID_ENROLMENTS,
)


def student_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all students, numbered alphabetically."""
    return students.student_roster(open_tables(spark, data_dir))


def student_counts(
    spark: SparkSession, data_dir: str, birth_year: int = 1999
) -> DataFrame:
    """Count female students and students born in ``birth_year``."""
    return students.student_counts(open_tables(spark, data_dir), birth_year)


def youngest_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal details of the youngest student."""
    return students.youngest_student(open_tables(spark, data_dir))


def student_transcripts(
    spark: SparkSession, data_dir: str, tax_id: str | None = None
) -> DataFrame:
    """Return the enrolled subjects and school years for ``tax_id``, or for all tax ids if omitted."""
    return students.student_transcripts(open_tables(spark, data_dir), tax_id)


def women_enrolled_in_degree(
    spark: SparkSession, data_dir: str, degree: str = STANDARD_DEGREE
) -> DataFrame:
    """Return women who have ever enrolled in the given degree."""
    return students.women_enrolled_in_degree(open_tables(spark, data_dir), degree)


def women_enrolled_in_year(
    spark: SparkSession,
    data_dir: str,
    start_year: int = 2015,
    subject: str | None = None,
) -> DataFrame:
    """Return women's enrolments in the given school year, optionally filtered by subject name."""
    return students.women_enrolled_in_year(
        open_tables(spark, data_dir), start_year, subject
    )


def enrolled_women_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled women by first name."""
    return students.enrolled_women_names(open_tables(spark, data_dir))


def teachers_without_phone(
    spark: SparkSession, data_dir: str, tax_suffix: str = "K"
) -> DataFrame:
    """Return professors with no phone number whose tax id ends with ``tax_suffix``."""
    return staff.teachers_without_phone(open_tables(spark, data_dir), tax_suffix)


def people_without_phone(
    spark: SparkSession, data_dir: str, tax_suffix: str = "K"
) -> DataFrame:
    """Return all people, including students, with no phone number whose tax id ends with ``tax_suffix``."""
    return staff.teachers_without_phone(
        open_tables(spark, data_dir), tax_suffix, kind=None
    )


def teacher_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all teachers, numbered alphabetically by department and name."""
    return staff.teacher_directory(open_tables(spark, data_dir))


def teacher_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teachers who have a department, numbered alphabetically by name."""
    return staff.teacher_departments(open_tables(spark, data_dir))


def department_staff(
    spark: SparkSession, data_dir: str, departments_dir: str | None = None
) -> DataFrame:
    """Return all departments, including unstaffed ones, with their teachers, numbered alphabetically."""
    departments = read_optional_table(spark, departments_dir, DEPARTMENTS)
    return staff.department_staff(open_tables(spark, data_dir), departments)


def people_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who do not belong to a department."""
    return staff.people_without_department(open_tables(spark, data_dir))


def people_not_teaching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who are not on the faculty."""
    return staff.people_not_teaching(open_tables(spark, data_dir))


def idle_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teachers with no assigned subject."""
    return staff.idle_teachers(open_tables(spark, data_dir))


def idle_department_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teachers who have a department but no assigned subject."""
    return staff.idle_teachers(open_tables(spark, data_dir), in_department=True)


def teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teachers by subject count, descending."""
    return staff.teaching_load(open_tables(spark, data_dir))


def teachers_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank department names by teacher count, descending."""
    return staff.teachers_per_department(open_tables(spark, data_dir))


def empty_departments(
    spark: SparkSession, data_dir: str, departments_dir: str | None = None
) -> DataFrame:
    """Return departments with no teachers."""
    departments = read_optional_table(spark, departments_dir, DEPARTMENTS)
    return staff.empty_departments(open_tables(spark, data_dir), departments)


def departments_never_teaching(
    spark: SparkSession, data_dir: str, departments_dir: str | None = None
) -> DataFrame:
    """Return departments that have never taught a subject."""
    departments = read_optional_table(spark, departments_dir, DEPARTMENTS)
    return staff.departments_never_teaching(open_tables(spark, data_dir), departments)


def underused_departments(
    spark: SparkSession, data_dir: str, departments_dir: str | None = None
) -> DataFrame:
    """Return departments that are unstaffed or have teachers with no assigned subject."""
    departments = read_optional_table(spark, departments_dir, DEPARTMENTS)
    return staff.underused_departments(open_tables(spark, data_dir), departments)


def subject_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subjects."""
    return open_tables(spark, data_dir).read(SUBJECTS)


def subjects_in_term(
    spark: SparkSession,
    data_dir: str,
    degree_id: int = STANDARD_DEGREE_ID,
    term: int = 1,
    study_year: int = 3,
) -> DataFrame:
    """Return the subjects for the given degree and term, flagging those in ``study_year``."""
    return subjects.subjects_in_term(
        open_tables(spark, data_dir), degree_id, term, study_year
    )


def subjects_per_degree(
    spark: SparkSession, data_dir: str, degrees_dir: str | None = None
) -> DataFrame:
    """Rank degree names by subject count, descending."""
    return subjects.subjects_per_degree(
        open_tables(spark, data_dir), read_optional_table(spark, degrees_dir, DEGREES)
    )


def unstaffed_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects with no teacher."""
    return subjects.unstaffed_subjects(open_tables(spark, data_dir))


def never_taught_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's subjects that have no enrolments."""
    return subjects.never_taught_subjects(open_tables(spark, data_dir))


def enrolment_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "initial",
) -> DataFrame:
    """Load enrolments into ``out_dir``, enforcing primary and foreign keys, and return each key's validation result."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    load_rows(
        warehouse,
        VALID_ENROLMENTS,
        FolderSource(spark, data_dir).read(ENROLMENTS),
        delivery,
    )
    return students.enrolment_validation_results(warehouse.current())
