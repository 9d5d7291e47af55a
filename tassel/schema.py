"""Column names, data types and outcome labels for student records."""

from collections.abc import Mapping

DROPOUT = "Dropout"
ENROLLED = "Enrolled"
GRADUATE = "Graduate"
OUTCOMES = (DROPOUT, ENROLLED, GRADUATE)
RESOLVED_OUTCOMES = (DROPOUT, GRADUATE)

# Numeric student attributes, in the column order used by files and tables.
MEASURE_TYPES = {
    "marital_status": "int",
    "gender": "int",
    "previous_grade": "double",
    "admission_grade": "double",
    "age": "int",
    "scholarship": "int",
    "mother_qualification": "int",
    "father_qualification": "int",
    "mother_occupation": "int",
    "father_occupation": "int",
    "sem1_units": "int",
    "sem1_grade": "double",
    "sem2_grade": "double",
    "unemployment_rate": "double",
    "inflation_rate": "double",
    "gdp": "double",
}
MEASURES = tuple(MEASURE_TYPES)
CONTINUOUS_MEASURES = tuple(
    name for name, dtype in MEASURE_TYPES.items() if dtype == "double"
)

# Input features for all graduation models, in feature vector order.
FEATURES = ("admission_grade", "age", "sem1_grade", "sem2_grade")

PARENT_CODES = (
    "mother_qualification",
    "father_qualification",
    "mother_occupation",
    "father_occupation",
)
NOMINAL_CODES = ("marital_status", *PARENT_CODES)
CATEGORY_CODES = ("marital_status", "gender", "scholarship", *PARENT_CODES)

# Schemas for input file records and the student register, respectively.
RECORD_TYPES = {"student_id": "bigint", **MEASURE_TYPES, "target": "string"}
STUDENT_TYPES = {
    "student_id": "bigint",
    "school_id": "bigint",
    "cohort_year": "smallint",
    **MEASURE_TYPES,
    "target": "string",
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
