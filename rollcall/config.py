"""Settings that the roster jobs share: mail domains, code maps and job parameters.

Everything a school would change lives here as plain data, so that jobs stay
pure DataFrame functions and tests can swap the values.
"""

from __future__ import annotations

from dataclasses import dataclass

# Mail domains used to build school accounts.
STUDENT_DOMAIN = "@students.example.org"
STAFF_DOMAIN = "@example.org"

# Grade names of the student information system and the grade codes that roster feeds expect (14 entries).
GRADE_CODES = {
    "Preschool": "Prekindergarten",
    "Kindergarten": "Kindergarten",
    "1st": "1",
    "2nd": "2",
    "3rd": "3",
    "4th": "4",
    "5th": "5",
    "6th": "6",
    "7th": "7",
    "8th": "8",
    "9th - DSD 1": "9",
    "10th - DSD 2 y1": "10",
    "11th - DSD 2 y2": "11",
    "10th (no DSD 2)": "12",
}

# Class term lengths and the term names of the sections feed.
TERM_NAMES = {"First": "S1", "Second": "S2", "Full Year": "Year"}

# Family-contact relations and the relationship roles of the SDS 2.1 feed.
# Null and the empty string also map to 'parent'; anything else is 'other'.
RELATIONSHIP_ROLES = {
    "Mother": "parent",
    "Father": "parent",
    "Stepmother": "parent",
    "Stepfather": "parent",
    "Parents": "parent",
    "Grandmother": "relative",
    "Grandfather": "relative",
    "Grandparents": "relative",
    "Aunt": "relative",
    "Uncle": "relative",
    "Sibling": "relative",
    "Relative": "relative",
    "Nanny": "aide",
    "DayCare Provider": "aide",
    "Helper": "aide",
    "Partner": "guardian",
}

# Family-contact relations and the guardian roles of the Clever layout.
# Anything not listed, null and '' included, is 'Parent'.
GUARDIAN_ROLES = {
    "Grandmother": "Relative",
    "Grandfather": "Relative",
    "Grandparents": "Relative",
    "Aunt": "Relative",
    "Uncle": "Relative",
    "Sibling": "Relative",
    "Relative": "Relative",
    "Close Friend": "Other",
    "Colleague": "Other",
    "Not Defined": "Other",
    "Nanny": "Aide",
}

# Relations that are known but map to the default role of one of the feeds.
OTHER_KNOWN_RELATIONS = ("Close Friend", "Colleague", "Not Defined", "Student")

# Contact ranking for family email and parent slots: a primary parent is 1,
# otherwise the relation decides, and anything else ranks 100.
RELATION_PRIORITY = {
    "Parents": 1,
    "Mother": 2,
    "Father": 3,
    "Grandmother": 4,
    "Grandfather": 5,
    "Stepmother": 6,
    "Stepfather": 7,
    "Aunt": 8,
    "Uncle": 9,
    "Relative": 10,
}
UNRANKED_PRIORITY = 100

# Positions of employees who teach, and the staff role each one gets.
TEACHING_POSITIONS = {"Teacher": "teacher", "Substitute": "substitute"}

# Class names that are adult classes in the Clever sections feed.
ADULT_CLASS_NAMES = ("Beginner's Class", "Conversation Class German")

# Custom (statistics) fields of the registration report: column, field name, default.
REGISTRATION_CUSTOM_FIELDS = (
    ("Allergies", "Allergies", ""),
    ("IEPor504", "IEP or 504 in regular school", ""),
    ("Nikolaus", "Permission for Nikolaus", "None"),
    ("PhotoRelease", "PhotoRelease", "N"),
)

# Statistic ID holding the Nikolaus permission in the class roster.
NIKOLAUS_STATISTIC_ID = "9255"

# Constants of the SDS 2.1 and Clever feeds.
SDS_COURSE_SUBJECT = "24039"
CLEVER_SECTION_SUBJECT = "Language"
CLEVER_LOW_GRADE = "Prekindergarten"
CLEVER_HIGH_GRADE = "12"

# Directory account defaults for planned student accounts.
ACCOUNT_AGE_GROUP = "Minor"
ACCOUNT_USAGE_LOCATION = "US"

# Exam report headers, renamed to the standard score columns.
FINAL_EXAM_HEADERS = {
    "First Name": "StudentFirstName",
    "Last Name": "StudentLastName",
    "ReadingRaw %ile": "Reading",
    "Listening and ViewingRaw %ile": "Listening_and_Viewing",
    "Total RawScore": "Points_out_of_100",
    "Percentile Total Group": "Percentile",
    "Award": "Award",
    "Level": "Level",
}


@dataclass(frozen=True)
class RosterConfig:
    """Parameters of one deployment; the defaults use example.org domains."""

    student_domain: str = STUDENT_DOMAIN
    staff_domain: str = STAFF_DOMAIN
    teacher_password: str | None = None
    school_number: str = "1000"
    principal_email: str = "principal@example.org"
    exam_school_name: str | None = None
    raw_exam_table: int = 7
    final_exam_table: int = 2
    group_prefix: str = "Class "
    add_to_group: str | None = None


DEFAULT = RosterConfig()
