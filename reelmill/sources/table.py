"""Atomic upserts into Parquet tables.

Spark has no MERGE for plain Parquet, and overwriting a directory while reading it loses data. An
upsert therefore joins the batch with the table and writes the result to a new directory, called a
layer. A versioned manifest lists the table's layers, and reads union them, dropping rows superseded
by newer layers (merge-on-read). Each write stores only its batch, readers never see partial
writes, and files are never modified or deleted.

A large layer can be rewritten with `partitionBy` on a hash bucket of the key, so that a small batch
scans only the buckets containing its keys.

Rows with vectors are too expensive to join or bucket. They are staged first, and only their keys
are joined with the table. Keys that replace existing rows are stored in a sidecar key index, which
is extended to all of the layer's keys when it is bucketed.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmill.errors import ConcurrentRunError, EncoderMismatchError
from reelmill.operators.rows import checkpoint_and_count, semi_join, union
from reelmill.session import checkpoint
from reelmill.sources.files import Folder
from reelmill.sources.schemas import CollectionSpec, TableSpec, to_ddl

# At this layer count, the next write first compacts the newest layers.
MAX_LAYERS = 16
# Maximum measured size of the keys in a broadcast join.
BROADCAST_KEY_BYTES = 64 << 20
# Staged layers up to this size have their keys broadcast when joined with the existing keys.
SMALL_TABLE_BYTES = 16 << 20
# Above this table size, it is worth collecting batch statistics to avoid shuffling the table.
LARGE_TABLE_BYTES = 1 << 30
# Target bucket size. `arrange` buckets layers that are more than twice this size.
BUCKET_BYTES = 32 << 20
# Maximum merge attempts when a commit conflicts with a concurrent writer.
MAX_COMMIT_ATTEMPTS = 4

_VERSION_FILE = "version-{:08d}.json"
_KEY_OVERHEAD_BYTES = 32
# A power of two, like every layer's bucket count. Limits the directories a scan has to list.
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class Layer:
    """One Parquet directory of a table.

    Attributes:
        shadow_bytes: Total size of the keys it replaces in older layers.
        buckets: Number of '_bucket=n' partitions, or 0 if the layer is not bucketed.
        keys: Optional sidecar key index holding only the keys and their `_replaces` flags.
        only_replacing: For a key index, whether it omits newly inserted keys.
    """

    path: str
    size_bytes: int
    shadow_bytes: int
    buckets: int = 0
    keys: "Layer | None" = None
    only_replacing: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, shadow_bytes: int = 0, buckets: int = 0
    ) -> "Layer":
        """Build layer metadata for an existing Parquet file or directory."""
        folder = Folder(spark, path)
        return cls(folder.qualified_path(), folder.size_bytes(), shadow_bytes, buckets)

    @classmethod
    def listed(cls, entry: dict) -> "Layer":
        """Deserialize a layer from a manifest entry."""
        keys = entry.get("keys")
        return cls(**entry | {"keys": keys and cls(**keys)})


@dataclass(frozen=True)
class StagedLayer:
    """An uncommitted `layer` and all `rows` written to it.

    Attributes:
        count: Number of rows, excluding those flagged `_aside`.
    """

    layer: Layer
    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Written:
    """The result of a write, with counts of inserted and replaced rows.

    Attributes:
        unchanged: Rows counted as replaced but not rewritten, because they were already stored.
    """

    table: "Table"
    layers: tuple[Layer, ...] = ()
    inserted: int = 0
    replaced: int = 0
    unchanged: tuple[DataFrame, ...] = ()

    def __add__(self, other: "Written") -> "Written":
        """Combine the results of two writes with disjoint keys."""
        counts = self.inserted + other.inserted, self.replaced + other.replaced
        unchanged = self.unchanged + other.unchanged
        return Written(self.table, self.layers + other.layers, *counts, unchanged)

    @property
    def count(self) -> int:
        return self.inserted + self.replaced

    @cached_property
    def rows(self) -> DataFrame:
        """The rows from this write only, read back from storage."""
        scans = [*map(self.table.scan, self.layers), *self.unchanged]
        return union(scans or [self.table.read().limit(0)]).drop("_replaces")


def stored(name: str) -> Column:
    """Reference a column of the existing row in an upsert expression; null for a new key."""
    return F.col(f"_stored_{name}")


class Table:
    """A table with one row per key. Input batches must not contain duplicate keys.

    Args:
        committing: Called with the table name; returns a context manager that wraps each commit.
        encoder: Name of the encoder that produced the vectors being written. Creating or replacing
            the table records it in the same commit; merges fail if it differs from the recorded one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        committing: Callable[[str], AbstractContextManager] = nullcontext,
        encoder: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._key = list(spec.key)
        self._folder = Folder(spark, path)
        self._committing = committing
        self._encoder = encoder

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the key and schema from its latest commit."""
        folder = Folder(spark, path)
        version = folder.last_number(_VERSION_FILE)
        if not version:
            raise FileNotFoundError(f"there is no table at {path}")
        spec_args = json.loads(folder.read_text(_VERSION_FILE.format(version)))["table"]
        return cls(
            spark,
            path,
            (CollectionSpec if "size" in spec_args else TableSpec)(**spec_args),
        )

    def exists(self) -> bool:
        return self._folder.has(_VERSION_FILE.format(1))

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._folder.last_number(_VERSION_FILE)

    def layers(self) -> list[Layer]:
        """Return the layers of the latest commit, oldest first."""
        return self._committed(self.version())[0]

    def encoder(self) -> str | None:
        """Return the recorded encoder name, or None if it is unknown."""
        return self._committed(self.version())[1]

    def require_encoder(self) -> None:
        """Raise `EncoderMismatchError` if the recorded encoder differs from this instance's."""
        self._extensible(self.version())

    def create(self, layers: Sequence[Layer] = ()) -> bool:
        """Create the table if it does not exist, optionally registering existing files in place."""
        return not self.exists() and self._publish(1, layers, self._encoder)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result.

        Args:
            near: Checkpointed rows that will be joined with the table on its bucket columns.
                Buckets that none of them hash to are pruned.
        """
        layers, _ = self._extensible(self.version())
        return self._live_rows(layers, self._buckets_of(near, layers)).drop(
            "_replaces", "_layer"
        )

    def read_labelled(self, result: Written, replaced: str = "updated") -> DataFrame:
        """Read the table with a write's `change` type per row: 'inserted', `replaced` or 'kept'."""
        layers = self.layers()
        indices = [
            index for index, layer in enumerate(layers) if layer in result.layers
        ]
        change = F.when(~F.col("_layer").isin(indices), "kept").when(
            F.col("_replaces"), replaced
        )
        rows = self._live_rows(layers)
        if any(layer.keys for layer in result.layers) and indices:
            flags = self._replacing(layers, indices)
            rows = rows.drop("_replaces").join(flags, [*self._key, "_layer"], "left")
        return rows.select(
            *self.spec.columns, change.otherwise("inserted").alias("change")
        )

    def digest(self) -> Column:
        """Return a 64-bit row hash, `digest`, for comparing rows without shuffling them."""
        columns = self.spec.stored_columns
        # xxhash64 skips nulls, so include null flags and array sizes in the hash.
        sizes = (
            F.size(name) for name, dtype in columns.items() if dtype.startswith("array")
        )
        return F.xxhash64(*columns, *map(F.isnull, columns), *sizes).alias("digest")

    def read_digests(self, filter_df: DataFrame) -> DataFrame | None:
        """Return the key and `digest` of rows matching `filter_df`, or None if no layer matches.

        Full rows are read only from layers with a match and are never shuffled. The digests are
        checkpointed, so reusing the result does not rescan those rows.

        Args:
            filter_df: Non-key column values to match. These columns are included in the result.
                Add a broadcast hint if it is small.
        """
        layers, _ = self._extensible(self.version())
        if not layers:
            return None
        scans = self._scans(layers)
        matches = union(
            [semi_join(scan, filter_df).select("_layer").limit(1) for scan in scans]
        )
        indices = [index for (index,) in matches.collect()]
        if not indices:
            return None
        cols = *self._key, *filter_df.columns, self.digest(), "_layer"
        # Spark would push a semi join below the digest projection and shuffle full rows.
        digests = [
            scans[i].select(*cols).join(filter_df.distinct(), filter_df.columns)
            for i in indices
        ]
        return self._without_replaced([checkpoint(union(digests))], layers).drop(
            "_layer"
        )

    def scan(self, layer: Layer, buckets: list[int] | None = None) -> DataFrame:
        """Read one layer, optionally pruned to the given `buckets`.

        `_replaces` flags keys that exist in an older layer, unless this layer has a key index.
        """
        metadata = {"_replaces": "boolean", "_aside": "boolean", "_bucket": "int"}
        rows = self.spark.read.schema(
            to_ddl(self.spec.stored_columns | metadata)
        ).parquet(layer.path)
        if layer.buckets and buckets is not None:
            rows = rows.filter(
                F.col("_bucket").isin({n % layer.buckets for n in buckets})
            )
        if layer.keys:
            rows = rows.filter("_aside is not true")
        return rows.drop("_aside", "_bucket")

    def upsert(
        self,
        batch: DataFrame,
        replace_if: Column | None = None,
        combine: dict[str, Column] | None = None,
    ) -> Written:
        """Insert new keys and update existing rows, subject to `replace_if` when given.

        Batch values overwrite existing ones, even when null. Columns missing from the batch are
        preserved. `combine` overrides columns with expressions over batch and `stored` values.
        """
        condition = (
            F.lit(True) if replace_if is None else ~F.col("_replaces") | replace_if
        )
        return self._merge(batch, condition, combine)

    def stage(self, batch: DataFrame, aside: Column | None = None) -> StagedLayer:
        """Write full rows to an uncommitted layer without a shuffle, ready for `put`.

        Args:
            aside: Flags rows that only the caller will read back, such as error records.
                These rows and any undeclared columns are never visible in the table.
        """
        self.require_encoder()
        path = self._new_path()
        columns = self.spec.stored_columns
        flagged = batch.withColumn("_aside", F.lit(False) if aside is None else aside)
        extras = (f"`{name}`" for name in flagged.columns if name not in columns)
        rows = flagged.selectExpr(
            *(self._checked_column(name, "_aside") for name in columns), *extras
        )
        observation = Observation()
        rows.observe(
            observation, F.expr("count_if(_aside is not true) as count")
        ).write.parquet(path)
        staged_df = self.spark.read.schema(rows.schema).parquet(path)
        return StagedLayer(
            Layer.at(self.spark, path), staged_df, observation.get["count"]
        )

    def put(self, staged: StagedLayer) -> Written:
        """Upsert rows that are expensive to compute or shuffle by committing their staged files.

        Only their keys are joined with the table, regardless of how many already exist.
        """
        rows = staged.rows.filter("_aside is not true")

        def write_key_index(layers: list[Layer]) -> Written:
            layer, replaced = self._list_keys(staged.layer, rows, layers)
            return Written(self, (layer,), staged.count - replaced, replaced)

        return self._extend(write_key_index)

    def insert(self, batch: DataFrame) -> Written:
        """Insert new keys and leave existing rows unchanged."""
        return self._merge(batch, ~F.col("_replaces"))

    def update(self, batch: DataFrame) -> Written:
        """Update existing rows with the batch's columns, ignoring unmatched keys."""
        return self._merge(batch, F.col("_replaces"))

    def replace(self, rows: DataFrame) -> Written:
        """Overwrite the table with `rows`, filling missing columns with null."""
        version = self.version()
        result = self._write(self._checked(self._matched(rows, self._live_rows([]))))
        self._swap(version, result.layers, self._encoder)
        return result

    def delete(self, keys: DataFrame) -> None:
        """Rewrite the table without the given keys. Do nothing if `keys` is empty."""
        version = self.version()
        to_delete = checkpoint_and_count(keys.select(self._key))
        if to_delete.count:
            layers, encoder = self._committed(version)
            remaining = self._live_rows(layers).join(
                to_delete.keys("*"), self._key, "left_anti"
            )
            result = self._write(remaining.withColumn("_replaces", F.lit(False)))
            self._swap(version, result.layers, encoder)

    def arrange(self) -> "Table":
        """Bucket large layers that are not yet bucketed. Call this before many small merges.

        For collections, only the key index is bucketed, since `put` reads only keys.
        """
        version = self.version()
        layers, encoder = self._committed(version)
        bucketed = [self._in_buckets(layer) for layer in layers]
        if bucketed != layers:
            # The data is unchanged, so a commit conflict is safe to ignore.
            self._publish(version + 1, bucketed, encoder)
        return self

    def _in_buckets(self, layer: Layer) -> Layer:
        if layer.buckets or layer.size_bytes <= 2 * BUCKET_BYTES:
            return layer
        if layer.keys or isinstance(self.spec, CollectionSpec):
            keys = layer.keys or self._key_lists._write(self._keys(layer)).layers[0]
            if keys.only_replacing:
                new_keys = self._all_keys(layer).join(
                    self._keys(layer), self._key, "left_anti"
                )
                flagged = union(
                    [self._keys(layer), new_keys.withColumn("_replaces", F.lit(False))]
                )
                (keys,) = self._key_lists._write(flagged).layers
            return replace(layer, keys=self._key_lists._in_buckets(keys))
        num_buckets = min(
            2 ** round(math.log2(layer.size_bytes / BUCKET_BYTES)), _MAX_BUCKETS
        )
        return self._write(self.scan(layer), num_buckets).layers[0]

    def _bucket(self, buckets: int) -> Column:
        columns = self.spec.found_by or self.spec.key
        typed_cols = (F.col(name).cast(self.spec.columns[name]) for name in columns)
        return F.pmod(F.xxhash64(*typed_cols), F.lit(buckets)).cast("int")

    def _buckets_of(
        self, rows: DataFrame | None, layers: list[Layer]
    ) -> list[int] | None:
        """Return the bucket IDs that `rows` hash to, or None if pruning does not apply."""
        if rows is None or not any((layer.keys or layer).buckets for layer in layers):
            return None
        return rows.agg(F.collect_set(self._bucket(_MAX_BUCKETS))).first()[0]

    def _swap(self, version: int, layers: Sequence[Layer], encoder: str | None) -> None:
        with self._committing(self.spec.name):
            if not self._publish(version + 1, layers, encoder):
                raise ConcurrentRunError(
                    f"{self.spec.name} changed while it was being replaced"
                )

    def _merge(
        self, batch: DataFrame, wanted: Column, combine: dict[str, Column] | None = None
    ) -> Written:
        """Join the batch with the latest version and commit the rows that satisfy `wanted`."""

        def write_merged(layers: list[Layer]) -> Written:
            nonlocal batch
            table_bytes = sum(layer.size_bytes for layer in layers)
            if table_bytes > LARGE_TABLE_BYTES or any(
                layer.buckets for layer in layers
            ):
                batch = checkpoint(batch)
                target = self._narrowed(batch, layers)
            else:
                target = self._live_rows(layers)
            merged = self._matched(batch, target).filter(wanted)
            return self._write(
                self._checked(merged.withColumns(combine) if combine else merged)
            )

        return self._extend(write_merged)

    def _extend(self, write_fn: Callable[[list[Layer]], Written]) -> Written:
        """Append the layers from `write_fn` in a new commit, retrying on conflict."""
        for _ in range(MAX_COMMIT_ATTEMPTS):
            version = self.version()
            layers, encoder = self._extensible(version)
            layers = self._compacted(layers)
            result = write_fn(layers)
            with self._committing(self.spec.name):
                all_layers = [*layers, *result.layers]
                if not result.count or self._publish(version + 1, all_layers, encoder):
                    return result
        raise ConcurrentRunError(f"other runs keep writing to {self.spec.name} first")

    @cached_property
    def _key_lists(self) -> "Table":
        """A helper table for reading and writing the layers' key indexes."""
        spec = self.spec
        columns = {name: spec.columns[name] for name in (*spec.key, *spec.found_by)}
        index_spec = TableSpec(spec.name, spec.key, columns, found_by=spec.found_by)
        return Table(self.spark, self._folder.path, index_spec)

    def _keys(self, layer: Layer, buckets: list[int] | None = None) -> DataFrame:
        return self._key_lists.scan(layer.keys or layer, buckets)

    def _all_keys(self, layer: Layer, buckets: list[int] | None = None) -> DataFrame:
        """Read a layer's keys from its key index if complete, otherwise from its data files."""
        if layer.keys and layer.keys.only_replacing:
            return self._key_lists.scan(layer, buckets)
        return self._keys(layer, buckets)

    def _list_keys(
        self, layer: Layer, rows: DataFrame, older: list[Layer]
    ) -> tuple[Layer, int]:
        """Index the keys of `rows` found in `older` layers; return the updated layer and key count.

        New keys are omitted because every table read scans this index.
        """
        buckets = self._buckets_of(rows, older)
        scans = [self._all_keys(old, buckets) for old in older] or [self._live_rows([])]
        existing_keys = union(scans).select(self._key)
        if layer.size_bytes <= SMALL_TABLE_BYTES:
            existing_keys = semi_join(
                existing_keys, F.broadcast(rows.select(self._key))
            )
        updates = semi_join(rows, existing_keys.hint("merge"))
        result = self._key_lists._write(updates.withColumn("_replaces", F.lit(True)))
        keys = replace(result.layers[0], only_replacing=True)
        return (
            replace(layer, shadow_bytes=keys.shadow_bytes, keys=keys),
            result.replaced,
        )

    def _narrowed(self, batch: DataFrame, layers: list[Layer]) -> DataFrame:
        """Prune a large table to the rows that could match the batch, before any shuffle.

        Scans skip buckets with no batch keys and files outside the batch's key range. If the keys
        are small enough, a broadcast semi join also filters the remaining rows to exact matches.
        """
        first_key = F.col(self._key[0])
        buckets = F.collect_set(self._bucket(_MAX_BUCKETS))
        agg_exprs = (
            F.min(first_key),
            F.max(first_key),
            F.sum(self._key_bytes()),
            buckets,
        )
        low, high, key_bytes, buckets = batch.agg(*agg_exprs).first()
        target = self._live_rows(layers, buckets).filter(
            first_key.between(F.lit(low), F.lit(high))
        )
        if (key_bytes or 0) <= BROADCAST_KEY_BYTES:
            target = semi_join(target, F.broadcast(batch.select(self._key)))
        return target

    def _matched(self, batch: DataFrame, target: DataFrame) -> DataFrame:
        """Left join the batch to `target`, filling missing columns and setting `_replaces`."""
        columns = self.spec.stored_columns
        batch_cols = batch.columns
        renamed = (f"`{name}` as `_stored_{name}`" for name in target.columns)
        existing = target.selectExpr(*self._key, *renamed)
        preserved = (
            f"`_stored_{name}` as `{name}`"
            for name in columns
            if name not in batch_cols
        )
        replaces = f"`_stored_{self._key[0]}` is not null as _replaces"
        return batch.join(existing, self._key, "left").selectExpr(
            "*", *preserved, replaces
        )

    def _live_rows(
        self, layers: list[Layer], buckets: list[int] | None = None
    ) -> DataFrame:
        """Return rows not superseded by a later layer, with their layer index in `_layer`."""
        if not layers:
            types = self.spec.stored_columns | {"_replaces": "boolean", "_layer": "int"}
            nulls = ", ".join(
                f"cast(null as {dtype}) as `{name}`" for name, dtype in types.items()
            )
            return self.spark.sql(f"select {nulls} limit 0")
        return self._without_replaced(self._scans(layers, buckets), layers, buckets)

    def _scans(
        self, layers: list[Layer], buckets: list[int] | None = None
    ) -> list[DataFrame]:
        return [
            self.scan(layer, buckets).withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        ]

    def _replacing(
        self, layers: list[Layer], indices: list[int], buckets: list[int] | None = None
    ) -> DataFrame:
        """Return the keys replaced by the layers at `indices`, with a broadcast hint if small."""
        keys = [
            self._keys(layers[i], buckets).withColumn("_layer", F.lit(i))
            for i in indices
        ]
        updated_keys = (
            union(keys).filter("_replaces").select(*self._key, "_layer", "_replaces")
        )
        can_broadcast = (
            sum(layers[i].shadow_bytes for i in indices) <= BROADCAST_KEY_BYTES
        )
        return F.broadcast(updated_keys) if can_broadcast else updated_keys

    def _without_replaced(
        self,
        scans: list[DataFrame],
        layers: list[Layer],
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Union `scans` (one per layer, or one covering all layers) and drop superseded rows."""
        update_indices = [
            i for i, layer in enumerate(layers) if i and layer.shadow_bytes
        ]
        if not update_indices:
            return union(scans)
        newer = self._replacing(layers, update_indices, buckets)
        newer = newer.selectExpr(
            *(f"`{name}` as `_new{name}`" for name in [*self._key, "_layer"])
        )
        keys_match = " and ".join(f"`{name}` = `_new{name}`" for name in self._key)
        is_superseded = F.expr(f"{keys_match} and _layer < _new_layer")
        older = union(scans[: update_indices[-1]]).join(
            newer, is_superseded, "left_anti"
        )
        return union([older, *scans[update_indices[-1] :]])

    def _compacted(self, layers: list[Layer]) -> list[Layer]:
        """Compact the newest layers once `MAX_LAYERS` is reached, skipping large older ones."""
        if len(layers) < MAX_LAYERS:
            return layers
        sizes = [layer.size_bytes for layer in layers]
        candidates = (
            i for i in range(len(layers) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(layers) - 2)
        (compacted,) = self._write(self._live_rows(layers[start:])).layers
        if any(layer.keys for layer in layers[start:]):
            compacted, _ = self._list_keys(
                compacted, self.scan(compacted), layers[:start]
            )
        return [*layers[:start], compacted]

    def _new_path(self) -> str:
        return f"{self._folder.path}/rows-{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, buckets: int = 0) -> Written:
        """Write a new uncommitted layer, collecting row counts during the write."""
        path = self._new_path()
        rows = rows.select(*self.spec.stored_columns, "_replaces")
        partition_cols = []
        if buckets:
            rows = rows.withColumn("_bucket", self._bucket(buckets))
            partition_cols = ["_bucket"]
            rows = rows.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket", *self._key
            )
        elif cluster_cols := self.spec.clustered_by:
            rows = rows.hint("rebalance", *cluster_cols).sortWithinPartitions(
                *cluster_cols
            )
        observation = Observation()
        replaces = F.col("_replaces")
        rows.observe(
            observation,
            F.count_if(~replaces).alias("inserted"),
            F.count_if(replaces).alias("replaced"),
            F.sum(F.when(replaces, self._key_bytes())).alias("shadow_bytes"),
        ).write.partitionBy(*partition_cols).parquet(path)
        metrics = observation.get
        layer = Layer.at(self.spark, path, metrics["shadow_bytes"] or 0, buckets)
        return Written(self, (layer,), metrics["inserted"], metrics["replaced"])

    def _checked(self, rows: DataFrame) -> DataFrame:
        """Validate new rows and cast them to the schema. Rewrites of existing rows skip this."""
        return rows.selectExpr(
            *map(self._checked_column, self.spec.stored_columns), "_replaces"
        )

    def _checked_column(self, name: str, skip_if: str = "false") -> str:
        """Build a SQL expression that validates a column and casts it to its declared type.

        A null key or wrong vector dimension fails the write, unless the row satisfies `skip_if`.
        """
        value = f"cast(`{name}` as {self.spec.stored_columns[name]})"
        if name in self._key:
            is_valid = f"`{name}` is not null"
            msg = f"the key {name} is null"
        elif name == "vector" and isinstance(self.spec, CollectionSpec):
            is_valid = f"size(vector) = {self.spec.size}"
            msg = f"vectors of {self.spec.name} have {self.spec.size} numbers"
        else:
            return f"{value} as `{name}`"
        return f"if({skip_if} or {is_valid}, {value}, raise_error('refused a row: {msg}')) as `{name}`"

    def _key_bytes(self) -> Column:
        key_exprs = ", ".join(f"string(`{name}`)" for name in self._key)
        return F.expr(f"octet_length(concat({key_exprs})) + {_KEY_OVERHEAD_BYTES}")

    def _committed(self, version: int) -> tuple[list[Layer], str | None]:
        """Read the layers and encoder from a version's manifest."""
        if not version:
            return [], None
        manifest = json.loads(self._folder.read_text(_VERSION_FILE.format(version)))
        return [Layer.listed(layer) for layer in manifest["layers"]], manifest.get(
            "encoder"
        )

    def _extensible(self, version: int) -> tuple[list[Layer], str | None]:
        """Like `_committed`, but validate the encoder. Empty tables default to this instance's."""
        layers, recorded = self._committed(version)
        if recorded and self._encoder not in (None, recorded):
            raise EncoderMismatchError(
                f"{self.spec.name} was made by the encoder {recorded!r}, not {self._encoder!r}"
            )
        return layers, recorded if layers else recorded or self._encoder

    def _publish(
        self, version: int, layers: Sequence[Layer], encoder: str | None
    ) -> bool:
        """Commit a version. Return False if another writer has already committed that version."""
        manifest = {
            "table": asdict(self.spec),
            "encoder": encoder,
            "layers": [asdict(layer) for layer in layers],
        }
        return self._folder.publish(
            _VERSION_FILE.format(version), json.dumps(manifest, indent=1)
        )
