"""A Parquet table that supports append and overwrite without modifying files that readers may be using.

Each write is a regular Spark output in a new numbered subdirectory, called a *part*. A part is committed once Spark
writes its ``_SUCCESS`` marker, so a job that fails midway leaves the table unchanged::

    fact_prices/00000001-all-empty/     full snapshot of the table at that time
    fact_prices/00000002-add-run-1/     rows appended since, under the label "run-1"

Compaction rewrites the small files into a snapshot part. A ``.kept`` manifest next to it lists the retained large files.

Concurrent writers are not supported. Obsolete parts are listed by :meth:`StoredTable.superseded`.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from closebell.sources import filesystem

_PART_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>all|add)-(?P<label>[\w-]+)"
)
_EMPTY = "empty"
_COMPACTED = "compacted"
_KEPT_SUFFIX = ".kept"

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class _Part:
    number: int
    whole: bool
    label: str
    path: str


class StoredTable:
    """A table stored under ``path``. Until its first overwrite, it also includes the rows at ``origin``.

    ``lookup_columns`` are denormalized columns outside the schema. They are written when present in the input, so that
    readers can use them for data skipping without a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        origin: str | None = None,
        lookup_columns: Sequence[StructField] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.origin = origin
        self.lookup_columns = lookup_columns

    def exists(self) -> bool:
        """Return whether the table has an origin or a committed write, even an empty one."""
        return self.origin is not None or any(map(self._is_finished, self._parts()))

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self._current_parts())

    def read_for_lookup(self) -> DataFrame:
        """Read the table with its lookup columns, which are null for rows written without them."""
        return self._read_paths(
            self._locations(self._current_parts()), self.lookup_columns
        )

    def last_write(self) -> tuple[int, str]:
        """Return the part number and label of the latest committed write, or ``(0, "")`` if there is none."""
        latest_part = next(filter(self._is_finished, reversed(self._parts())), None)
        return (latest_part.number, latest_part.label) if latest_part else (0, "")

    def read_since(self, part_number: int) -> DataFrame | None:
        """Read the rows appended after ``part_number``, or return None if rows may have changed in any other way."""
        later_parts = [part for part in self._parts() if part.number > part_number]
        if [part.number for part in later_parts] != list(
            range(part_number + 1, part_number + 1 + len(later_parts))
        ):
            return None
        change_parts = [
            part
            for part in later_parts
            if part.label != _COMPACTED and self._is_finished(part)
        ]
        return (
            None
            if any(part.whole for part in change_parts)
            else self._scan(change_parts)
        )

    def read_added(self) -> DataFrame:
        """Read the rows appended since the latest snapshot part."""
        return self._scan([part for part in self._current_parts() if not part.whole])

    def read_labelled(self, label: str) -> DataFrame | None:
        """Read the latest append under ``label``, or return None if none was committed since the last truncation."""
        for part in reversed(self._parts()):
            if part.label == (_EMPTY if part.whole else label) and self._is_finished(
                part
            ):
                return None if part.whole else self._scan([part])
        return None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.truncate()

    def truncate(self) -> None:
        """Overwrite the table with an empty snapshot."""
        self.replace(self._scan([]), _EMPTY)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` and return the stored rows. Idempotent per ``label``: a repeated call writes nothing."""
        existing_df = self.read_labelled(label)
        return (
            self._scan([self._write(df, label, whole=False)])
            if existing_df is None
            else existing_df
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, label, whole=True)

    def upsert(self, df: DataFrame, keys: Sequence[str], label: str) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality."""
        if self.exists():
            join_conditions = [
                col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
            ]
            unchanged_df = (
                self.read()
                .alias("old")
                .join(df.alias("new"), join_conditions, "left_anti")
            )
            df = unchanged_df.unionByName(df.select(*self.schema.names))
        self.replace(df, label)

    def amend(self, df: DataFrame, keys: Sequence[str], label: str) -> None:
        """Replace the rows appended under ``label`` if they are still a separate part; otherwise upsert on ``keys``."""
        if any(
            part.label == label and not part.whole for part in self._current_parts()
        ):
            self._write(df, label, whole=False)
        else:
            self.upsert(df, keys, label)

    def part_count(self) -> int:
        """Return the number of active parts that a reader has to open."""
        return len(self._current_parts())

    def files(self) -> dict[str, int]:
        """Return the size in bytes of each active data file."""
        return {
            file: size
            for sizes in self._files_by_location().values()
            for file, size in sizes.items()
        }

    def compact(
        self,
        layout_fn: Callable[[DataFrame], DataFrame],
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> bool:
        """Compact files smaller than half of ``target_bytes``, applying ``layout_fn``, until at most one remains.

        Larger files are not rewritten, so the cost scales with the data added since the last compaction.
        Return True if any files were compacted.
        """
        compacted = False
        while True:
            files_by_location = self._files_by_location()
            small_files = {
                file: size
                for sizes in files_by_location.values()
                for file, size in sizes.items()
                if 2 * size < target_bytes
            }
            if len(small_files) < 2:
                return compacted
            kept_paths = []
            for location, sizes in files_by_location.items():
                kept_paths += (
                    [location]
                    if small_files.keys().isdisjoint(sizes)
                    else sorted(sizes.keys() - small_files.keys())
                )
            df = layout_fn(self._read_paths(list(small_files))).coalesce(
                math.ceil(sum(small_files.values()) / target_bytes)
            )
            self._write(df, _COMPACTED, whole=True, kept=kept_paths)
            compacted = True

    def highest(self, id_column: str) -> int:
        """Return the maximum id, or 0 if the table is empty. Ids increase across parts, so the scan stops at the latest non-empty one."""
        for part in reversed(self._current_parts()):
            max_row = (
                self._scan([part]).select(id_column).orderBy(desc(id_column)).first()
            )
            if max_row is not None:
                return max_row[0]
        return 0

    def unused_ids(self, id_column: str) -> Column:
        """Return a column of unique ids above the stored maximum, for new rows. Each task generates ids independently."""
        return monotonically_increasing_id() + (self.highest(id_column) + 1)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete parts: those replaced by later writes and earlier uncommitted ones."""
        current_parts = self._current_parts()
        latest_number = max((part.number for part in current_parts), default=0)
        referenced_names = {
            name
            for location in self._locations(current_parts)
            for name in location.split("/")
        }
        return [
            part.path
            for part in self._parts()
            if part.number < latest_number
            and part.path.split("/")[-1] not in referenced_names
        ]

    def _parts(self) -> list[_Part]:
        matches = filter(
            None,
            map(
                _PART_NAME_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.path),
            ),
        )
        return [
            _Part(
                int(m["number"]),
                m["kind"] == "all",
                m["label"],
                f"{self.path}/{m.string}",
            )
            for m in matches
        ]

    def _is_finished(self, part: _Part) -> bool:
        return filesystem.exists(self.spark, f"{part.path}/_SUCCESS")

    def _current_parts(self) -> list[_Part]:
        """Return the latest snapshot part, then the latest later append per label, ordered by each label's first write."""
        base_parts = [_Part(0, True, "origin", self.origin)] if self.origin else []
        appended_parts = []
        for part in filter(self._is_finished, reversed(self._parts())):
            if part.whole:
                base_parts = [part]
                break
            appended_parts.append(part)
        return [
            *base_parts,
            *{part.label: part for part in reversed(appended_parts)}.values(),
        ]

    def _locations(self, parts: Sequence[_Part]) -> list[str]:
        """Return the parts' directories, plus the older directories and files listed in their compaction manifests."""
        manifest_paths = [
            part.path + _KEPT_SUFFIX
            for part in parts
            if part.whole and part.label == _COMPACTED
        ]
        manifests = (
            filesystem.read_text(self.spark, path)
            for path in manifest_paths
            if filesystem.exists(self.spark, path)
        )
        return [part.path for part in parts] + [
            location for manifest in manifests for location in manifest.splitlines()
        ]

    def _files_by_location(self) -> dict[str, dict[str, int]]:
        return {
            path: filesystem.get_data_file_sizes(self.spark, path)
            for path in self._locations(self._current_parts())
        }

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._read_paths(self._locations(parts))

    def _read_paths(
        self, paths: Sequence[str], extra_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, df: DataFrame, label: str, *, whole: bool, kept: Sequence[str] = ()
    ) -> _Part:
        # An orphaned manifest, whose part was never written, also reserves its part number.
        matches = filter(
            None,
            map(_PART_NAME_PATTERN.match, filesystem.list_names(self.spark, self.path)),
        )
        part_number = max((int(m["number"]) for m in matches), default=0) + 1
        part_name = f"{part_number:08d}-{'all' if whole else 'add'}-{label}"
        if not _PART_NAME_PATTERN.fullmatch(part_name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        part = _Part(part_number, whole, label, f"{self.path}/{part_name}")
        if kept:
            filesystem.write_text(self.spark, part.path + _KEPT_SUFFIX, "\n".join(kept))
        schema = StructType(
            [
                *self.schema,
                *(field for field in self.lookup_columns if field.name in df.columns),
            ]
        )
        writer = df.selectExpr(*schema.names).to(schema).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(part.path)
        return part
