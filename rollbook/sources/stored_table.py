"""A versioned Parquet table that jobs can update safely on any file system, without a table-format library.

Each commit writes a new layer (a directory of Parquet files) and then a small version file that lists the active
layers. Until that file appears, readers see the previous version, so an interrupted job can simply be rerun.
Files are never overwritten or deleted. Layers of similar size are compacted as they accumulate, so the layer count
and write amplification grow only logarithmically. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from rollbook.errors import MissingInputError
from rollbook.operators.conform import stack_by_name
from rollbook.operators.joins import lookup_join
from rollbook.session import borrowed_settings
from rollbook.sources import markers
from rollbook.sources.side_notes import (
    CONCURRENT_WRITER_SETTINGS,
    NOTES,
    PART,
    ROWS,
    SIDE_OUTPUT_COLUMN,
    output_partition_column,
    partition_uri,
)

# Above this many layers, compaction starts at a layer whose newer layers total at least MERGE_FACTOR times its size.
UNMERGED_LAYERS = 8
MERGE_FACTOR = 3
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Layer:
    """The directory written by one commit. It supersedes older rows that share one of its keys or match ``hides``."""

    folder: str
    size_bytes: int
    key: Sequence[str] = ()
    hides: Sequence[str] = ()
    lists_keys: bool = False


@dataclass(frozen=True)
class Version:
    """The table state after a commit. ``notes`` stores a job's progress atomically with its rows."""

    number: int = 0
    layers: Sequence[Layer] = ()
    schemas: Mapping[str, dict] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``uri``, created by its first commit.

    A commit may include ``companion_parts``, such as a load log. Every commit must then include them.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = markers.qualify_uri(spark, uri)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 is the table before its first commit."""
        number = self._newest_number() if number is None else number
        if number == 0:
            return Version()
        metadata = json.loads(markers.read(self.spark, self._version_uri(number)))
        return Version(
            **{**metadata, "layers": [Layer(**layer) for layer in metadata["layers"]]}
        )

    def exists(self) -> bool:
        return self._has_version(1)

    def read(self, part: str = ROWS, number: int | None = None) -> DataFrame:
        """Read the table's rows or a companion ``part`` at the given version, or the latest by default."""
        version = self.version(number)
        if part not in version.schemas:
            raise MissingInputError(f"The table {self.uri} has no {part} yet.")
        return self._visible(version, 0, part)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
        **companion_parts: DataFrame,
    ) -> None:
        """Replace the entire table with ``rows``."""
        base = replace(self.version(), layers=(), partition_by=partition_by)
        self._commit(self._with_layer(base, {ROWS: rows, **companion_parts}), notes)

    def append(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        **companion_parts: DataFrame,
    ) -> None:
        self._commit(
            self._with_layer(self._merged(), {ROWS: rows, **companion_parts}), notes
        )

    def append_noted(
        self,
        df: DataFrame,
        notes: Mapping,
        **part_builders: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append rows and their side output in one pass. Build companion parts from the side output, then return it."""
        base, folder = self._merged(), uuid.uuid4().hex
        uri = f"{self.uri}/{folder}"
        with borrowed_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            df.select("*", output_partition_column()).write.partitionBy(
                PART, *base.partition_by
            ).parquet(uri)
        markers.make_folders(
            self.spark, partition_uri(uri, ROWS), partition_uri(uri, NOTES)
        )
        side_output_df = self.spark.read.schema(f"{SIDE_OUTPUT_COLUMN} string").parquet(
            partition_uri(uri, NOTES)
        )
        parts = {
            part: build_part(side_output_df)
            for part, build_part in part_builders.items()
        }
        self._commit(
            self._with_layer(
                replace(base, schemas={ROWS: _stored_schema(df)}), parts, folder
            ),
            notes,
        )
        return side_output_df

    def replace_where(self, condition: str, rows: DataFrame) -> None:
        """Replace the rows matching a SQL condition with ``rows``. Prefer a condition on the partition columns."""
        self._commit(self._with_layer(self._merged(), {ROWS: rows}, hides=[condition]))

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        notes: Mapping | None = None,
        list_keys: bool = False,
        **companion_parts: DataFrame,
    ) -> None:
        """Upsert each part, replacing all existing rows whose ``key`` appears in its new rows or in ``cleared``.

        Set ``list_keys`` when many rows share a key. The distinct keys are then stored separately, so that Spark can
        see how small the key set is and filter out superseded rows without shuffling the older layers.
        """
        base, parts = self._merged(), {ROWS: rows, **companion_parts}
        if any(layer.key and list(layer.key) != list(key) for layer in base.layers):
            raise ValueError(
                f"The table {self.uri} is kept by another key than {list(key)}."
            )
        if cleared is not None:
            tombstones_df = cleared.select(*key, lit(True).alias(_TOMBSTONE_COLUMN))
            parts = {
                part: stack_by_name([df, tombstones_df]) for part, df in parts.items()
            }
        self._commit(
            self._with_layer(
                base, parts, key=key, lists_keys=list_keys and bool(base.layers)
            ),
            notes,
        )

    def compact(self) -> None:
        """Rewrite the table as a single layer for the best read performance."""
        self._commit(self._folded(self.version(), 0))

    def _merged(self) -> Version:
        """Return the latest version, applying size-tiered compaction if it has too many layers."""
        version = self.version()
        if len(version.layers) > UNMERGED_LAYERS:
            for index, layer in enumerate(version.layers[:-1]):
                newer_layers = version.layers[index + 1 :]
                # Appended rows must not supersede older rows by key, so only a full compaction mixes appends and upserts.
                can_compact = index == 0 or all(
                    bool(other.key) == bool(layer.key) for other in newer_layers
                )
                if (
                    can_compact
                    and sum(other.size_bytes for other in newer_layers)
                    >= MERGE_FACTOR * layer.size_bytes
                ):
                    return self._folded(version, index)
        return version

    def _folded(self, version: Version, start_index: int) -> Version:
        """Compact the layers from ``start_index`` onward into one layer that supersedes the same older rows."""
        older_layers = version.layers[:start_index]
        layers_to_compact = version.layers[start_index:]
        parts = {
            part: self._visible(version, start_index, part) for part in version.schemas
        }
        delete_conditions = (
            sorted(
                {condition for layer in layers_to_compact for condition in layer.hides}
            )
            if older_layers
            else ()
        )
        lists_keys = bool(older_layers) and any(
            layer.lists_keys for layer in layers_to_compact
        )
        base = replace(version, layers=older_layers)
        return self._with_layer(
            base,
            parts,
            key=layers_to_compact[-1].key,
            hides=delete_conditions,
            lists_keys=lists_keys,
        )

    def _visible(self, version: Version, start_index: int, part: str) -> DataFrame:
        """Read and merge the layers from ``start_index`` onward. Tombstones are retained if older layers remain."""
        layers = version.layers[start_index:]
        schema = StructType.fromJson(version.schemas[part]).add(
            _TOMBSTONE_COLUMN, "boolean"
        )
        reader = self.spark.read.schema(schema)
        part_uris = [
            partition_uri(f"{self.uri}/{layer.folder}", part) for layer in layers
        ]
        if version.partition_by or any(
            layer.key or layer.hides for layer in layers[1:]
        ):
            layer_dfs = [reader.parquet(uri).select(*schema.names) for uri in part_uris]
            key_dfs = [
                (
                    reader.parquet(self._keys_uri(layer, part))
                    if layer.lists_keys
                    else None
                )
                for layer in layers
            ]
            df = _merge_layers(layer_dfs, key_dfs, layers)
        else:
            df = reader.parquet(*part_uris)
        return (
            df
            if start_index
            else df.where(isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )

    def _with_layer(
        self,
        base: Version,
        parts: Mapping[str, DataFrame],
        folder: str = "",
        **layer_kwargs,
    ) -> Version:
        folder = folder or uuid.uuid4().hex
        uri = f"{self.uri}/{folder}"
        for part, df in parts.items():
            df.write.partitionBy(*base.partition_by).parquet(partition_uri(uri, part))
        layer = Layer(folder, markers.total_bytes(self.spark, uri), **layer_kwargs)
        if layer.lists_keys:
            for part, df in parts.items():
                written_df = self.spark.read.schema(df.schema).parquet(
                    partition_uri(uri, part)
                )
                written_df.select(*layer.key).distinct().write.parquet(
                    self._keys_uri(layer, part)
                )
        schemas = {part: _stored_schema(df) for part, df in parts.items()}
        return replace(
            base, layers=[*base.layers, layer], schemas={**base.schemas, **schemas}
        )

    def _commit(self, pending: Version, notes: Mapping | None = None) -> None:
        version = replace(
            pending, number=pending.number + 1, notes={**pending.notes, **(notes or {})}
        )
        markers.create(
            self.spark, self._version_uri(version.number), json.dumps(asdict(version))
        )

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the thousands that a stream can create.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda number: not self._has_version(number),
            )
            - 1
        )

    def _has_version(self, number: int) -> bool:
        return markers.exists(self.spark, self._version_uri(number))

    def _version_uri(self, number: int) -> str:
        return f"{self.uri}/_versions/{number:08d}.json"

    def _keys_uri(self, layer: Layer, part: str) -> str:
        return f"{self.uri}/{layer.folder}/keys/{part}"


def _stored_schema(rows: DataFrame) -> dict:
    return (
        rows.drop(_TOMBSTONE_COLUMN, SIDE_OUTPUT_COLUMN).schema.toNullable().jsonValue()
    )


def _merge_layers(
    layer_dfs: list[DataFrame], key_dfs: list[DataFrame | None], layers: Sequence[Layer]
) -> DataFrame:
    """Union the layers, dropping rows superseded by a newer layer. Only the keys of upsert layers are aggregated."""
    for index, layer in enumerate(layers):
        for condition in layer.hides:
            layer_dfs[:index] = [
                df.where(f"({condition}) IS NOT TRUE") for df in layer_dfs[:index]
            ]
            # The condition may delete every row for a key, which makes the older key lists stale.
            key_dfs[:index] = [None] * index
    upsert_indices = [
        index for index, layer in enumerate(layers) if index > 0 and layer.key
    ]
    if not upsert_indices:
        return stack_by_name(layer_dfs)
    last_upsert_index = upsert_indices[-1]
    key = layers[upsert_indices[-1]].key
    indexed_dfs = [
        df.withColumn("_height", lit(index)) for index, df in enumerate(layer_dfs)
    ]
    key_sources = [
        df if key_df is None else key_df for df, key_df in zip(layer_dfs, key_dfs)
    ]
    upserted_df = stack_by_name(
        [
            key_sources[index].withColumn("_height", lit(index))
            for index in upsert_indices
        ]
    )
    latest_per_key_df = upserted_df.groupBy(*key).agg(F.max("_height").alias("_newest"))
    retained_df = lookup_join(
        stack_by_name(indexed_dfs[:last_upsert_index]), latest_per_key_df, key, "left"
    ).where("_newest IS NULL OR _height >= _newest")
    return stack_by_name(
        [retained_df.drop("_newest", "_height"), *layer_dfs[last_upsert_index:]]
    )
