"""Maintain the student register by merging batches of change data capture (CDC) records."""

from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.jobs.states import COMPACTION_THRESHOLD, VersionedStateTable, patch_sizes
from tassel.plans.changes import states_from_changes, states_from_register
from tassel.runtime import create_local_df
from tassel.schema import DROPOUT, STUDENT_TYPES, to_ddl
from tassel.sources import folders
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema

CHANGE_EFFECTS = ("stale", "inserted", "deleted", "updated", "ignored")
TOTAL_COLUMNS = ("total_count", "dropout_count")
LOG_TYPES = {
    "delivery_month": "date",
    **dict.fromkeys(("changes", *CHANGE_EFFECTS, *TOTAL_COLUMNS), "bigint"),
}

_ATTRIBUTE_COLUMNS = [name for name in STUDENT_TYPES if name != "student_id"]
# A change replaces the whole row, so the log and totals need only these columns from the old row.
_COMPARED_COLUMNS = ["target"]


class StudentRegister:
    """Full student records in a ``VersionedStateTable``, with running totals and a merge log."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        compaction_threshold: float = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._states = VersionedStateTable(spark, location, compaction_threshold)

    def create_if_absent(self, students: DataFrame) -> None:
        """Write ``students`` as the initial version if no version exists."""
        if self._states.versions.latest() is None:
            totals = students.agg(
                F.count("*"), F.count_if(F.col("target") == DROPOUT)
            ).first()
            write_ledger = partial(
                self._write_ledger, dict(zip(TOTAL_COLUMNS, totals)), {}
            )
            states = states_from_register(students, _ATTRIBUTE_COLUMNS)
            self._states.create(states, write_ledger, rows=totals[0])

    def merge(
        self,
        changes: DataFrame,
        month: date | None = None,
        change_count: int | None = None,
    ) -> None:
        """Apply each student's latest insert, update or delete, regardless of arrival order.

        The batch is logged if ``month`` is given. Replaying a logged batch is a no-op, and passing
        new changes for an already logged month raises ``ValueError``. The log records the number
        of distinct changes, which is computed unless ``change_count`` is provided.
        """
        ledger = self._ledger()
        comparison_df = self._states.compare(
            states_from_changes(changes, _ATTRIBUTE_COLUMNS), _COMPARED_COLUMNS
        )
        if str(month) in ledger["log"]:
            if not comparison_df.where("is_newer").isEmpty():
                raise ValueError(
                    f"Another delivery has already been merged for {month}"
                )
            return
        merge_metrics, sizes = comparison_df.agg(
            F.struct(*_effect_counts()), patch_sizes()
        ).first()
        totals = {
            name: ledger["totals"][name] + merge_metrics[name] for name in TOTAL_COLUMNS
        }
        if month is not None:
            if change_count is None:
                change_count = changes.select("change_id").distinct().count()
            ledger["log"][str(month)] = (
                {"changes": change_count} | merge_metrics.asDict() | totals
            )
        self._states.merge(
            comparison_df, partial(self._write_ledger, totals, ledger["log"]), sizes
        )

    def merge_months(self, changes: DataFrame) -> None:
        """Merge a stored backlog in one batch per ``month``, looking up affected students only once."""
        distinct_changes = changes.select("month", "change_id").distinct()
        monthly_counts = sorted(distinct_changes.groupBy("month").count().collect())
        with (
            self._states.expecting(changes, _COMPARED_COLUMNS)
            if len(monthly_counts) > 1
            else nullcontext()
        ):
            for month, change_count in monthly_counts:
                self.merge(changes.where(F.col("month") == month), month, change_count)

    def read(self) -> DataFrame:
        """Read the students in the latest committed version."""
        return self._states.read().where("present").select(*STUDENT_TYPES)

    def log(self) -> DataFrame:
        """Return the merge metrics and resulting register totals for each logged batch."""
        rows = [
            (date.fromisoformat(month), *(counts[name] for name in list(LOG_TYPES)[1:]))
            for month, counts in self._ledger()["log"].items()
        ]
        return create_local_df(self._spark, rows, to_ddl(LOG_TYPES))

    def _ledger(self) -> dict:
        versions = self._states.versions
        version_dir = versions.path(versions.current())
        return folders.read_document(self._spark, f"{version_dir}/ledger.json")

    def _write_ledger(self, totals: dict, merge_log: dict, version_dir: str) -> None:
        folders.write_document(
            self._spark,
            f"{version_dir}/ledger.json",
            {"totals": totals, "log": merge_log},
        )


def run_register_merge(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    students_path: str,
    month: date | None = None,
) -> DataFrame:
    """Merge a batch of changes into ``register``, initializing it from ``students_path`` if needed."""
    register = _open_register(spark, output_path, students_path)
    register.merge(read_with_schema(spark, input_path, "student_changes"), month)
    return register.read()


def run_monthly_merges(
    spark: SparkSession, input_path: str, output_path: str, students_path: str
) -> DataFrame:
    """Partition a change backlog by arrival month, merge each month in order, and return the log."""
    register = _open_register(spark, output_path, students_path)
    changes = read_with_schema(spark, input_path, "student_changes").drop("note")
    changes_with_month = changes.withColumn(
        "month", F.trunc(F.col("received_at").cast("date"), "month")
    )
    partitioned_changes = write_table(
        changes_with_month, f"{output_path}/deliveries", ["month"]
    )
    register.merge_months(partitioned_changes)
    return register.log()


def _open_register(
    spark: SparkSession, output_path: str, students_path: str
) -> StudentRegister:
    register = StudentRegister(spark, f"{output_path}/register")
    register.create_if_absent(read_with_schema(spark, students_path, "students"))
    return register


def _effect_counts() -> list[Column]:
    """Build aggregates over a state comparison: ``CHANGE_EFFECTS`` counts and ``TOTAL_COLUMNS`` deltas."""
    is_newer = F.col("is_newer")
    present_before, present_after = (
        F.col(f"{side}.present").eqNullSafe(True) for side in ("before", "after")
    )
    counts = {
        "stale": F.count_if(~is_newer),
        "inserted": F.count_if(is_newer & ~present_before & present_after),
        "deleted": F.count_if(is_newer & present_before & ~present_after),
        "updated": F.count_if(is_newer & present_before & present_after),
        "ignored": F.count_if(is_newer & ~present_before & ~present_after),
    }
    dropouts_after = F.count_if(
        is_newer & present_after & (F.col("after.target") == DROPOUT)
    )
    dropouts_before = F.count_if(
        is_newer & present_before & (F.col("before.target") == DROPOUT)
    )
    counts["total_count"] = counts["inserted"] - counts["deleted"]
    counts["dropout_count"] = dropouts_after - dropouts_before
    return [count.alias(name) for name, count in counts.items()]
