"""Versioned storage of each student's latest state, with upsert cost scaling with batch size."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tassel.plans.changes import CHANGE_ORDER, STATE_COLUMN_TYPES, get_latest_states
from tassel.runtime import checkpoint_eagerly, new_scratch_path
from tassel.sources import folders
from tassel.sources.bucketed import (
    choose_bucket_count,
    build_id_filter,
    read_bucketed,
    write_bucketed,
)
from tassel.sources.versions import VersionedOutput

# Compact once the patch rows exceed this fraction of the base table's rows.
COMPACTION_THRESHOLD = 0.05
# Consolidate this many patches into one to limit the number of directories read.
CONSOLIDATE_EVERY = 50

Writer = Callable[[str], object]


@dataclass(frozen=True)
class _VersionLayout:
    """Manifest of a version: one base table plus the patches from ``first_patch`` onward."""

    schema: str
    buckets: int
    table_rows: int
    table_version: int = 0
    first_patch: int = 1
    patch_rows: int = 0
    # Number of new students inserted by the patches.
    added_rows: int = 0


class VersionedStateTable:
    """A base table of states plus one patch per batch, bucketed identically by ``student_id``.

    Each state records the change that produced it, and deleted students remain as tombstones, so
    late or duplicate changes can be detected as stale. Every batch writes a new version, so an
    interrupted write leaves existing data intact. Only compaction shuffles the base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        compaction_threshold: float = COMPACTION_THRESHOLD,
        consolidate_every: int = CONSOLIDATE_EVERY,
    ):
        self.versions = VersionedOutput(spark, location)
        self._spark = spark
        self._rewrite_share = compaction_threshold
        self._consolidate_every = consolidate_every
        self._excerpt: DataFrame | None = None

    def create(
        self,
        states: DataFrame,
        write_extras: Writer | None = None,
        rows: int | None = None,
    ) -> None:
        """Write version 0, including any output that ``write_extras`` adds to its directory.

        Pass the row count as ``rows`` to avoid counting the states first.
        """
        rows = states.count() if rows is None else rows
        layout = _VersionLayout(
            states.schema.toNullable().toDDL(), choose_bucket_count(rows), rows
        )
        with self.versions.writing(0) as version_dir:
            write_bucketed(states, f"{version_dir}/table", layout.buckets)
            folders.write_document(
                self._spark, f"{version_dir}/layout.json", asdict(layout)
            )
            if write_extras:
                write_extras(version_dir)

    @contextmanager
    def expecting(self, students: DataFrame, columns: Sequence[str]) -> Iterator[None]:
        """Prefetch the given students and ``columns`` in a single scan of the base table.

        In this context ``compare`` reads that subset instead, so it must not need other data.
        """
        version = self.versions.current()
        student_ids = checkpoint_eagerly(students.select("student_id").distinct())
        id_filter = self.filter_for(student_ids, unique=True)
        base = _select_state_columns(self._parts(version)[0], columns).where(id_filter)
        self._store_excerpt(
            base.join(student_ids, "student_id", "semi"), self._layout(version).buckets
        )
        try:
            yield
        finally:
            self._excerpt = None

    def compare(
        self, updates: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``before``, ``after`` and ``is_newer`` for each student in ``updates``.

        ``before`` is the stored state, or null, and ``after`` is the latest incoming state. If
        ``columns`` is given, no other attributes are read for ``before``.
        """
        updates = checkpoint_eagerly(get_latest_states(updates))
        id_filter = self.filter_for(updates, unique=True)
        base, patches = self._parts(self.versions.current())
        matched = [
            _select_state_columns(df, columns)
            .where(id_filter)
            .join(updates, "student_id", "semi")
            for df in (base if self._excerpt is None else self._excerpt, patches)
        ]
        current = get_latest_states(matched[0].union(matched[1]))
        before = current.select(
            "student_id", F.struct(*current.columns).alias("before")
        )
        after = updates.select("student_id", F.struct(*updates.columns).alias("after"))
        is_newer = (_state_order_key("after") > _state_order_key("before")).alias(
            "is_newer"
        )
        return checkpoint_eagerly(
            after.join(before, "student_id", "left").select("*", is_newer)
        )

    def merge(
        self, comparison: DataFrame, write_extras: Writer, sizes: Row | None = None
    ) -> None:
        """Upsert newer states from ``compare`` into a new version, with ``write_extras`` output.

        Callers that already aggregate ``comparison`` can pass its ``patch_sizes`` as ``sizes``.
        """
        version = self.versions.current() + 1
        layout = self._layout(version - 1)
        patch = comparison.where("is_newer").select("after.*")
        sizes = sizes or comparison.agg(patch_sizes()).first()[0]
        layout = replace(
            layout,
            patch_rows=layout.patch_rows + sizes.rows,
            added_rows=layout.added_rows + sizes.added,
        )
        if version - layout.first_patch >= self._consolidate_every:
            patch = get_latest_states(self._parts(version - 1)[1].unionByName(patch))
            layout = replace(layout, first_patch=version)

        with self.versions.writing(version) as version_dir:
            write_bucketed(patch, f"{version_dir}/patch", layout.buckets)
            if layout.patch_rows > self._rewrite_share * layout.table_rows:
                layout = self._rewritten(version, layout)
            folders.write_document(
                self._spark, f"{version_dir}/layout.json", asdict(layout)
            )
            write_extras(version_dir)

    def read(self) -> DataFrame:
        """Return every student's state in the latest complete version, including tombstones."""
        return _apply_patches(*self._parts(self.versions.current()))

    def filter_for(self, students: DataFrame, unique: bool = False) -> str:
        """Build a predicate that prunes the states to roughly the materialized ``students``."""
        return build_id_filter(
            students, self._layout(self.versions.current()).table_rows, unique
        )

    def _rewritten(self, version: int, layout: _VersionLayout) -> _VersionLayout:
        """Compact the patches into a new base table, adding buckets if its size has doubled."""
        base, patches = self._parts(version, layout)
        num_rows = layout.table_rows + layout.added_rows
        num_buckets = (
            choose_bucket_count(num_rows)
            if choose_bucket_count(num_rows) >= 2 * layout.buckets
            else layout.buckets
        )
        write_bucketed(
            _apply_patches(base, patches),
            f"{self.versions.path(version)}/table",
            num_buckets,
        )
        if self._excerpt is not None:
            # Compacted patches are not read again, so apply them to the prefetched subset too.
            subset = _apply_patches(
                self._excerpt, patches.select(self._excerpt.columns)
            )
            self._store_excerpt(subset, num_buckets)
        return _VersionLayout(
            layout.schema, num_buckets, num_rows, version, first_patch=version + 1
        )

    def _store_excerpt(self, states: DataFrame, num_buckets: int) -> None:
        path = new_scratch_path(self._spark, "excerpt")
        write_bucketed(states, path, num_buckets)
        schema = states.schema.toNullable().toDDL()
        self._excerpt = read_bucketed(self._spark, path, schema, num_buckets)

    def _layout(self, version: int) -> _VersionLayout:
        path = f"{self.versions.path(version)}/layout.json"
        return _VersionLayout(**folders.read_document(self._spark, path))

    def _parts(
        self, version: int, layout: _VersionLayout | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a version's base table and its uncompacted patches."""
        layout = layout or self._layout(version)

        def read(path: str) -> DataFrame:
            return read_bucketed(self._spark, path, layout.schema, layout.buckets)

        base = read(f"{self.versions.path(layout.table_version)}/table")
        if layout.first_patch > version:
            return base, base.where(F.lit(False))
        return base, read(f"{self.versions.pattern(layout.first_patch, version)}/patch")


def patch_sizes() -> Column:
    """Build an aggregate over ``compare`` output counting patch ``rows`` and students ``added``."""
    is_newer = F.col("is_newer")
    is_insert = is_newer & F.isnull("before")
    return F.struct(
        F.count_if(is_newer).alias("rows"), F.count_if(is_insert).alias("added")
    )


def _select_state_columns(
    states: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    return (
        states
        if columns is None
        else states.select("student_id", *STATE_COLUMN_TYPES, *columns)
    )


def _state_order_key(state_col: str) -> Column:
    """Return the sort key for the state in ``state_col``; a null state sorts first."""
    return F.struct(*[F.col(f"{state_col}.{name}") for name in CHANGE_ORDER])


def _apply_patches(base: DataFrame, patches: DataFrame) -> DataFrame:
    patched_ids = patches.select("student_id").hint("shuffle_hash")
    return base.join(patched_ids, "student_id", "left_anti").union(
        get_latest_states(patches)
    )
