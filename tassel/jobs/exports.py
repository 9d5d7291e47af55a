"""Row-level exports of the student register for downstream consumers."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.labels import binary_label, is_held_out
from tassel.functions.numbers import all_finite, finite_or_null, row_sum
from tassel.operators.ordering import sorted_with_position
from tassel.operators.summaries import value_counts
from tassel.operators.tables import cast_double, filter_class, rows_to_json
from tassel.schema import DROPOUT, FEATURES
from tassel.sources import folders
from tassel.sources.sinks import write_lines, write_table

# Maps column names to the field names the dashboard expects.
DASHBOARD_FIELDS = {
    "student_id": "StudentId",
    "target": "Target",
    "sem1_grade": "FirstSemGrade",
    "sem2_grade": "SecondSemGrade",
    "unemployment_rate": "UnemploymentRate",
    "inflation_rate": "InflationRate",
    "gdp": "GDP",
}
TRAIN = "train"
TEST = "test"
INCOMPLETE = "incomplete"


def export_students_json(students: DataFrame, output_path: str) -> DataFrame:
    """Write students to ``students_json`` as JSON Lines, one object per student.

    Returns each student's ``json`` text and its field count (``members``); null fields are omitted.
    """
    field_count = row_sum(
        F.col(name).isNotNull().cast("int") for name in DASHBOARD_FIELDS
    )
    json_df = rows_to_json(
        students, DASHBOARD_FIELDS, ["student_id", field_count.alias("members")]
    )
    write_lines(json_df.select("json"), f"{output_path}/students_json")
    return json_df.select("student_id", "json", "members")


def write_dropout_roster(students: DataFrame, output_path: str) -> DataFrame:
    """Write all dropouts to ``dropout_roster`` with row numbers ordered by admission grade, then id.

    Null and non-finite grades sort first. Reading the files in name order preserves the global sort.
    """
    dropouts = filter_class(students, "target", DROPOUT).select(
        "student_id",
        "school_id",
        finite_or_null("admission_grade").alias("admission_grade"),
        "age",
    )
    roster = sorted_with_position(dropouts, ["admission_grade", "student_id"])
    roster = roster.select("student_id", "position", *dropouts.columns[1:])
    return write_table(roster, f"{output_path}/dropout_roster")


def write_example_split(students: DataFrame, output_path: str) -> DataFrame:
    """Write labelled graduation examples to ``examples/split=train`` and ``examples/split=test``.

    Both partitions store ``features`` as an MLlib vector. The same scan writes rows with missing or
    non-finite features to ``examples/split=incomplete``; ``split_counts.json`` has all three counts.
    """
    is_complete = all_finite(FEATURES)
    split = (
        F.when(~is_complete, INCOMPLETE)
        .when(is_held_out("student_id"), TEST)
        .otherwise(TRAIN)
    )
    examples = cast_double(students, FEATURES).select(
        "student_id",
        *FEATURES,
        F.when(is_complete, array_to_vector(F.array(*FEATURES))).alias("features"),
        binary_label("target").alias("label"),
        split.alias("split"),
    )
    written_df = write_table(examples, f"{output_path}/examples", ["split"])
    counts = dict.fromkeys((TRAIN, TEST, INCOMPLETE), 0)
    counts.update(value_counts(written_df, "split").collect())
    folders.write_document(
        students.sparkSession, f"{output_path}/split_counts.json", counts
    )
    return filter_class(written_df, "split", TRAIN, TEST)
