"""Versioned Parquet tables with merge-on-read upserts.

Plain Parquet directories cannot be updated safely under concurrent reads, and a job cannot
overwrite its own input. Each write therefore stores its rows and keys in a new version directory,
and a read is a single anti-join of all rows against the keys replaced by later versions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from courtledger.functions.text import quoted
from courtledger.sources.folders import Folder
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.versions import VERSION_COLUMN, VersionedFolder

_ROWS, _KEYS = "_kind=rows", "_kind=keys"
_REPLACED_IN_COLUMN = "_replaced_in"

# Spark reads an empty partition value back as null, so this sentinel is stored instead.
_EMPTY_PARTITION = "__EMPTY_STRING__"

# Maps each row or key subdirectory to its segments, as (version, size in bytes) pairs.
Segments = Mapping[str, Sequence[Sequence[int]]]


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports atomic upserts by ``key``.

    Each write stores only its own rows and keys. Reads never write, and return each key's rows
    from the latest version containing that key; a key may have multiple rows. Once a partition has
    ``fold_at`` small trailing segments, only those are compacted into one, so each row is
    rewritten a logarithmic number of times.

    Until it is overwritten, the table also includes the rows returned by ``initial``, which are
    read in place. Without ``initial``, it starts as an empty table with ``schema``.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None
    initial: Callable[[], DataFrame] | None = None
    fold_at: int = 8

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._folder().last_commit() is not None

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to ``partitions``. Later writes do not affect it."""
        commit = self._folder().last_commit()
        if commit is None:
            return self._within(self._unchanged_rows(), partitions)
        df = self._scan(_ROWS, commit["pieces"], commit)
        if commit["keeps_initial"]:
            if self.initial is None:
                raise ValueError(
                    f"{self.path} builds on initial rows, but none were given."
                )
            initial_df = self.initial().withColumn(VERSION_COLUMN, F.lit(0))
            df = initial_df.unionByName(df, allowMissingColumns=True)
        return self._without_replaced(
            self._within(df, partitions), commit, 0, partitions
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self._change(df, None, None, replacing=False)

    def replace(
        self,
        df: DataFrame,
        clearing: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df`` by key, also deleting the existing rows for any keys in ``clearing``.

        New columns are added to the table schema. Streaming callers pass ``batch_id`` for
        idempotency: a batch that has already been committed is skipped.
        """
        if not self.key:
            raise ValueError("Only a table with a key can have rows replaced.")
        if batch_id is None or batch_id > self._last()["batch_id"]:
            self._change(df, clearing, batch_id, replacing=True)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        version = self._folder().unused_version()
        overrides = {
            "schema": df.schema.jsonValue(),
            "pieces": {},
            "keeps_initial": False,
        }
        self._commit(version, self._last() | overrides, self._write(df, _ROWS, version))

    def compact(self) -> None:
        """Rewrite the table as a single version so that older versions are no longer read."""
        self.overwrite(_rebalance(self.read(), self.partition_by))

    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _last(self) -> dict:
        return self._folder().last_commit() or {
            "schema": StructType().jsonValue(),
            "pieces": {},
            "keeps_initial": self.initial is not None,
            "batch_id": -1,
        }

    def _unchanged_rows(self) -> DataFrame:
        if self.initial is not None:
            return self.initial()
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return literal_dataframe(self.spark, [], self.schema).limit(0)

    def _change(
        self,
        df: DataFrame,
        clearing: DataFrame | None,
        batch_id: int | None,
        replacing: bool,
    ) -> None:
        commit = self._last()
        version = self._folder().unused_version()
        current_schema = StructType.fromJson(commit["schema"])
        new_fields = [
            field for field in df.schema if field.name not in current_schema.names
        ]
        commit["schema"] = StructType([*current_schema, *new_fields]).jsonValue()
        if batch_id is not None:
            commit["batch_id"] = batch_id
        new_segments = self._write(df, _ROWS, version)
        if replacing and (commit["pieces"] or commit["keeps_initial"]):
            keys_df = self._scan(_ROWS, new_segments, commit).select(*self.key)
            if clearing is not None:
                keys_df = keys_df.unionByName(clearing.select(*self.key))
            keys_df = keys_df.distinct().withColumn(_REPLACED_IN_COLUMN, F.lit(version))
            new_segments |= self._write(keys_df, _KEYS, version)
        self._fold(self._commit(version, commit, new_segments))

    def _fold(self, commit: dict) -> None:
        to_compact = {
            subdir: _select_segments_to_compact(segments)
            for subdir, segments in commit["pieces"].items()
        }
        to_compact = {
            subdir: segments
            for subdir, segments in to_compact.items()
            if len(segments) >= self.fold_at
        }
        if not to_compact:
            return
        version = self._folder().unused_version()
        new_segments = {}
        if start_versions := [
            segments[0][0]
            for subdir, segments in to_compact.items()
            if subdir.startswith(_ROWS)
        ]:
            df = self._without_replaced(
                self._scan(_ROWS, to_compact, commit), commit, min(start_versions)
            )
            new_segments |= self._write(
                df.hint("rebalance", *self._folders(df)), _ROWS, version
            )
        if len(start_versions) < len(to_compact):
            latest_version = F.max(_REPLACED_IN_COLUMN).alias(_REPLACED_IN_COLUMN)
            keys_df = (
                self._scan(_KEYS, to_compact, commit)
                .groupBy(*self.key)
                .agg(latest_version)
            )
            new_segments |= self._write(keys_df, _KEYS, version)
        for subdir, segments in to_compact.items():
            commit["pieces"][subdir] = commit["pieces"][subdir][: -len(segments)]
        self._commit(version, commit, new_segments)

    def _without_replaced(
        self,
        df: DataFrame,
        commit: dict,
        min_version: int,
        partitions: Sequence | None = None,
    ) -> DataFrame:
        """Drop superseded rows. Spark knows the stored keys' size and broadcasts them if small."""
        newer_key_segments = {
            subdir: [segment for segment in segments if segment[0] > min_version]
            for subdir, segments in commit["pieces"].items()
            if subdir.startswith(_KEYS)
        }
        if any(newer_key_segments.values()):
            keys_df = self._within(
                self._scan(_KEYS, newer_key_segments, commit), partitions
            )
            key_conditions = [
                F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
                for name in self.key
            ]
            is_older = F.col(f"old.{VERSION_COLUMN}") < F.col(_REPLACED_IN_COLUMN)
            df = df.alias("old").join(
                keys_df.alias("new"), [*key_conditions, is_older], "left_anti"
            )
        return df.drop(VERSION_COLUMN)

    def _scan(self, kind: str, segments: Segments, commit: dict) -> DataFrame:
        folder, schema = self._folder(), StructType.fromJson(commit["schema"])
        if kind == _KEYS:
            schema = StructType([schema[name] for name in self.key]).add(
                _REPLACED_IN_COLUMN, "integer"
            )
        # "}" is the only glob metacharacter that Spark leaves unescaped in partition paths.
        paths = [
            folder.path_of(version) + "/" + subdir.replace("}", "\\}")
            for subdir in segments
            for version, _ in segments[subdir]
            if subdir.startswith(kind)
        ]
        reader = self.spark.read.schema(schema.add(VERSION_COLUMN, "integer"))
        df = reader.option("basePath", folder.path).parquet(*paths)
        return self._rename_partition(
            df.select(*map(quoted, schema.names)), _EMPTY_PARTITION, ""
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> dict:
        path = self._folder().path_of(version)
        partition_cols = self._folders(df)
        df = self._rename_partition(df, "", _EMPTY_PARTITION)
        df.write.parquet(f"{path}/{kind}", partitionBy=partition_cols)
        sizes = Folder(self.spark, path).sizes(
            "/".join([kind, *(f"{name}=*" for name in partition_cols)])
        )
        return {subdir: [(version, size)] for subdir, size in sizes.items()}

    def _commit(self, version: int, commit: dict, new_segments: Segments) -> dict:
        for subdir, segments in new_segments.items():
            commit["pieces"][subdir] = [*commit["pieces"].get(subdir, ()), *segments]
        self._folder().make_visible(version, commit)
        return commit

    def _folders(self, df: DataFrame) -> list[str]:
        return [self.partition_by] if self.partition_by in df.columns else []

    def _within(self, df: DataFrame, partitions: Sequence | None) -> DataFrame:
        if partitions is None or not self._folders(df):
            return df
        return df.filter(F.col(self.partition_by).isin(list(partitions)))

    def _rename_partition(
        self, df: DataFrame, old_value: str, new_value: str
    ) -> DataFrame:
        name = self.partition_by
        if not self._folders(df) or not isinstance(
            df.schema[name].dataType, StringType
        ):
            return df
        return df.withColumn(
            name, F.when(F.col(name) == old_value, new_value).otherwise(F.col(name))
        )


def _select_segments_to_compact(
    segments: Sequence[Sequence[int]],
) -> Sequence[Sequence[int]]:
    """Return the suffix starting at the first segment no larger than all later ones combined."""
    sizes = [size for _, size in segments]
    start_indices = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return segments[next(start_indices, len(segments)) :]


def _rebalance(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Coalesce small partitions into fewer files and split large ones across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the new snapshot."""
    table = Table(df.sparkSession, path, partition_by=partition_by)
    table.overwrite(_rebalance(df, partition_by))
    return table.read()
