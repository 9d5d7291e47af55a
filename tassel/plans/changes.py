"""Latest student states and outcome transitions from the register's change log (CDC).

Changes are applied in ``changed_at``, ``change_id`` order, regardless of out-of-order or duplicate
delivery. A delete marks the student as absent; any other operation is a full-row upsert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName
from tassel.operators.ordering import with_previous
from tassel.operators.partitioning import MAX_GROUP_ROWS
from tassel.operators.tables import filter_class
from tassel.schema import ENROLLED, RESOLVED_OUTCOMES

CHANGE_ORDER = ("changed_at", "change_id")
STATE_COLUMN_TYPES = {
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "present": "boolean",
}


def states_from_changes(
    changes: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the state after each change: ``student_id``, ``STATE_COLUMN_TYPES`` and ``columns``."""
    is_present = ~F.col("op").eqNullSafe("delete")
    return changes.select(
        "student_id", *CHANGE_ORDER, is_present.alias("present"), *columns
    )


def states_from_register(
    students: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Convert register rows to initial states that sort before all changes."""
    null_sort_keys = [
        F.lit(None).cast(STATE_COLUMN_TYPES[name]).alias(name) for name in CHANGE_ORDER
    ]
    return students.select(
        "student_id", *null_sort_keys, F.lit(True).alias("present"), *columns
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each student. Partial aggregation keeps skewed keys cheap."""
    latest_state = F.max_by(F.struct(*states.columns[1:]), F.struct(*CHANGE_ORDER))
    return (
        states.groupBy("student_id")
        .agg(latest_state.alias("state"))
        .select("student_id", "state.*")
    )


def outcome_transitions(
    students: DataFrame, changes: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Count changes and distinct students by change ``kind``, previous outcome and new outcome."""
    replayed = _replay_changes(changes, max_group_rows)
    # Pre-aggregate so the join sees only a few rows per student, however many changes they have.
    transition_counts = replayed.groupBy(
        "student_id", "previous", "present", "target"
    ).count()
    initial_states = states_from_register(students, ["target"]).select(
        "student_id", F.struct("present", "target").alias("registered")
    )
    previous_state = F.coalesce("previous", "registered")
    return (
        transition_counts.join(initial_states, "student_id", "left")
        .groupBy(
            _classify_change(previous_state).alias("kind"),
            previous_state["target"].alias("from_target"),
            F.col("target").alias("to_target"),
        )
        .agg(
            F.sum("count").alias("changes"),
            F.count_distinct("student_id").alias("students"),
        )
    )


def first_resolved_outcomes(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``outcome`` and ``settled_at`` for each student's first enrolled-to-resolved change."""
    resolved_changes = filter_class(
        _replay_changes(changes, MAX_GROUP_ROWS), "target", *RESOLVED_OUTCOMES
    )
    enrolled = filter_class(students, "target", ENROLLED)
    # Only a student's first change needs a register lookup to find the previous state.
    initial_transitions = resolved_changes.where(F.isnull("previous")).join(
        enrolled, "student_id", "left_semi"
    )
    transitions = resolved_changes.where(
        F.col("previous.target") == ENROLLED
    ).unionByName(initial_transitions)
    return transitions.groupBy("student_id").agg(
        F.min_by("target", F.struct(*CHANGE_ORDER)).alias("outcome"),
        F.min("changed_at").alias("settled_at"),
    )


def _replay_changes(changes: DataFrame, max_group_rows: int) -> DataFrame:
    """Deduplicate changes and add the ``previous`` state. Deletes have a null ``target``."""
    states = states_from_changes(changes, ["target"])
    states = states.withColumn(
        "target", F.when(F.col("present"), F.col("target"))
    ).distinct()
    lag_columns = ["present", "target"]
    return with_previous(
        states, ["student_id"], CHANGE_ORDER, lag_columns, max_group_rows
    )


def _classify_change(previous_state: Column) -> Column:
    was_present = previous_state["present"].eqNullSafe(True)
    is_present = F.col("present")
    return (
        F.when(~was_present, F.when(is_present, "added").otherwise("ignored"))
        .when(~is_present, "removed")
        .when(previous_state["target"].eqNullSafe(F.col("target")), "kept")
        .otherwise("moved")
    )
