"""Table definitions and constants for the university domain."""

from tallyhouse.sources.tables import Table

# Values of persons.kind and persons.sex. Matching is case- and accent-insensitive.
STUDENT = "alumno"
PROFESSOR = "profesor"
WOMAN = "M"

# Default degree name and id for the reports.
STANDARD_DEGREE = "Grado en Ingeniería Informática (Plan 2015)"
STANDARD_DEGREE_ID = 7

# A teacher is any person with on_faculty set, regardless of kind. Former teachers retain their last department.
PERSONS = Table(
    "persons",
    """person_id bigint, tax_id string, first_name string, surname1 string, surname2 string, phone string,
    sex string, kind string, birth_date date, on_faculty boolean, department_id bigint, department_name string""",
    key=("person_id",),
    required=("on_faculty",),
    is_input=True,
)
SUBJECTS = Table(
    "subjects",
    """subject_id bigint, subject_name string, term int, study_year int, degree_id bigint, degree_name string,
    teacher_id bigint""",
    key=("subject_id",),
    is_input=True,
)
# Raw input, including duplicate and incomplete rows.
ENROLMENTS = Table(
    "enrolments",
    "student_id bigint, subject_id bigint, start_year int, end_year int",
    is_input=True,
)
VALID_ENROLMENTS = Table(
    "valid_enrolments",
    ENROLMENTS.ddl,
    key=("student_id", "subject_id", "start_year"),
    parents={"student_id": PERSONS, "subject_id": SUBJECTS},
    append_only=True,
)

# Optional lookup tables, which also include degrees with no subjects and departments that no person references.
DEGREES = Table("degrees", "degree_id bigint, degree_name string", key=("degree_id",))
DEPARTMENTS = Table(
    "departments",
    "department_id bigint, department_name string",
    key=("department_id",),
)
