import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmill.errors import ConcurrentRunError
from reelmill.sources import table as tables
from reelmill.sources.schemas import FRAMES, TableSpec
from reelmill.sources.table import Table, stored
from tests.building import make_unit_vector, make_df, table, values

SPEC = TableSpec(
    "things", ("key",), {"key": "string", "amount": "int", "mark": "string"}
)


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, "key string, amount int", list(rows))


@pytest.fixture
def things(spark, tmp_path) -> Table:
    target_table = Table(spark, str(tmp_path / "things"), SPEC)
    target_table.upsert(
        table(spark, SPEC, [{"key": key, "amount": 1, "mark": "m"} for key in "ab"])
    )
    return target_table


def content(df) -> list[tuple]:
    return values(df, *df.columns)


def test_upsert_overwrites_source_columns_including_nulls_and_preserves_others(
    things, batch
):
    result = things.upsert(batch(("a", None), ("A", 2)))
    assert (result.inserted, result.replaced) == (1, 1)
    assert content(things.read_labelled(result)) == [
        ("A", 2, None, "inserted"),
        ("a", None, "m", "updated"),
        ("b", 1, "m", "kept"),
    ]


def test_upsert_applies_update_condition_and_merge_expressions(things, batch):
    things.upsert(
        batch(("a", 0), ("b", 5), ("c", 0)),
        replace_if=F.col("amount") > stored("amount"),
        combine={"amount": F.col("amount") + F.zeroifnull(stored("amount"))},
    )
    assert values(things.read(), "key", "amount") == [("a", 1), ("b", 6), ("c", 0)]


def test_insert_skips_existing_keys_and_update_skips_new_keys(things, batch):
    things.insert(batch(("a", 2), ("c", 2)))
    things.update(batch(("b", 3), ("d", 3)))
    assert values(things.read(), "key", "amount") == [("a", 1), ("b", 3), ("c", 2)]


def test_empty_batch_does_not_commit(things, batch):
    result = things.upsert(batch())
    assert things.version() == 1
    assert values(things.read_labelled(result), "change") == ["kept", "kept"]


def test_replace_preserves_snapshot_isolation_for_readers(things, batch):
    snapshot_df = things.read()
    things.replace(batch(("z", 9)))
    assert (values(snapshot_df, "key"), values(things.read(), "key")) == (
        ["a", "b"],
        ["z"],
    )


def test_delete_rewrites_table_only_when_given_keys(things, batch):
    things.delete(batch())
    assert things.version() == 1
    things.delete(batch(("a", None), ("unknown", None)))
    assert content(things.read()) == [("b", 1, "m")]


def test_small_upsert_into_bucketed_table_reads_only_matching_buckets(
    spark, tmp_path, things, batch, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 4000)
    things.replace(
        spark.range(8000).selectExpr("string(id) as key", "int(id) as amount")
    )
    (layer,) = things.arrange().layers()
    assert layer.buckets >= 16 and things.arrange().layers() == [layer]
    assert things.read().count() == 8000

    # Corrupt the files in all other buckets so that reads fail unless those buckets are pruned.
    for path in (tmp_path / "things").glob("*/_bucket=*/*.parquet"):
        keys = pq.ParquetFile(path).read()["key"].to_pylist()
        assert keys == sorted(keys)
        if not {"1", "999"} & set(keys):
            path.write_bytes(bytes(path.stat().st_size))
    updates_df = batch(("1", 10), ("999", 10))
    things.upsert(updates_df, combine={"amount": F.col("amount") + stored("amount")})
    assert values(
        things.read(near=updates_df).join(updates_df, "key", "semi"), "amount"
    ) == [11, 1009]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        things.read().count()


def test_failed_write_leaves_table_unchanged(things, batch):
    with pytest.raises(PySparkException, match="the key key is null"):
        things.upsert(batch(("a", 5), (None, 5)).repartition(4))
    assert values(things.read(), "amount") == [1, 1]


@pytest.mark.parametrize("vector", [None, [1.0, 0.0]])
def test_collection_rejects_null_or_wrong_dimension_vectors(spark, corpus, vector):
    points = [
        {"id": "good", "vector": make_unit_vector(0)},
        {"id": "bad", "vector": vector},
    ]
    with pytest.raises(PySparkException, match="512 numbers"):
        corpus.frames.upsert(table(spark, FRAMES, points))
    assert corpus.frames.read().isEmpty()


def test_upsert_retries_on_conflict_and_preserves_concurrent_write(
    spark, tmp_path, things, batch
):
    @contextmanager
    def inject_conflict_once(_):
        if things.version() == 1:
            things.update(make_df(spark, "key string, mark string", [("a", "other")]))
        yield

    Table(spark, str(tmp_path / "things"), SPEC, inject_conflict_once).upsert(
        batch(("a", 2))
    )
    assert content(things.read()) == [("a", 2, "other"), ("b", 1, "m")]


def test_upsert_fails_after_repeated_conflicts_and_preserves_concurrent_writes(
    spark, tmp_path, things, batch
):
    @contextmanager
    def inject_conflict(_):
        things.upsert(batch(("first", 1)))
        yield

    with pytest.raises(ConcurrentRunError):
        Table(spark, str(tmp_path / "things"), SPEC, inject_conflict).upsert(
            batch(("second", 2))
        )
    assert values(things.read(), "key") == ["a", "b", "first"]


def test_table_opens_without_spec(spark, tmp_path, things):
    assert content(Table.open(spark, str(tmp_path / "things")).read()) == content(
        things.read()
    )
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_repeated_upserts_match_reference_dict_and_respect_max_layers(
    things, batch, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(tables, "BROADCAST_KEY_BYTES", broadcast_bytes)
    rng, expected = random.Random(6), {"a": 1, "b": 1}
    for step, batch_size in enumerate([3, 3, 900, 4, 6, 5, 7, 3]):
        updates = {f"k{n}": step for n in rng.sample(range(batch_size + 5), batch_size)}
        things.upsert(batch(*updates.items()))
        expected |= updates
        assert values(things.read(), "key", "amount") == sorted(expected.items())
        assert len(things.layers()) <= 3


def test_put_replaces_by_key_and_excludes_rejected_rows(spark, things):
    rows = [
        ("a", 2, None, None),
        ("c", 2, None, None),
        (None, 0, "", "lost"),
        ("b", 0, "", "bad"),
    ]
    source_df = make_df(
        spark, "key string, amount int, mark string, fault string", rows
    )
    staged = things.stage(source_df, aside=F.col("fault").isNotNull())
    assert values(staged.rows, "fault") == [None, None, "bad", "lost"]
    assert values(things.read(), "amount") == [1, 1]
    result = things.put(staged)
    assert (result.inserted, result.replaced) == (1, 1)
    assert content(result.rows) == [("a", 2, None), ("c", 2, None)]
    assert content(things.read_labelled(result)) == [
        ("a", 2, None, "updated"),
        ("b", 1, "m", "kept"),
        ("c", 2, None, "inserted"),
    ]
    with pytest.raises(PySparkException, match="the key key is null"):
        things.stage(source_df)


@pytest.mark.parametrize("small_bytes", [0, tables.SMALL_TABLE_BYTES])
def test_put_records_only_replaced_keys_and_counts_duplicates(
    things, batch, monkeypatch, small_bytes
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", small_bytes)

    def stage_and_put(keys: str, amount: int) -> tuple[int, int, list[str]]:
        source_df = batch(*((key, amount) for key in keys)).withColumn(
            "mark", F.lit(None)
        )
        result = things.put(things.stage(source_df))
        recorded_keys = pq.read_table(result.layers[0].keys.path)["key"].to_pylist()
        return result.inserted, result.replaced, recorded_keys

    assert stage_and_put("aacc", 2) == (2, 2, ["a", "a"])
    assert stage_and_put("cd", 3) == (1, 1, ["c"])
    assert stage_and_put("", 4) == (0, 0, []) and len(things.layers()) == 3
    assert values(things.read(), "key", "amount") == [*zip("aabcd", [2, 2, 1, 3, 3])]


def test_bucketing_records_all_put_keys_and_keeps_replaced_rows_hidden(
    things, batch, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 100)
    monkeypatch.setattr(tables, "_MAX_BUCKETS", 4)
    things.put(things.stage(batch(("a", 2), ("c", 2)).withColumn("mark", F.lit("m"))))
    recorded_keys = pq.read_table(
        things.arrange().layers()[1].keys.path, ignore_prefixes=[".", "_S"]
    )
    assert recorded_keys.sort_by("key")["_replaces"].to_pylist() == [True, False]
    result = things.put(
        things.stage(batch(("c", 3), ("d", 3)).withColumn("mark", F.lit("m")))
    )
    assert (result.inserted, result.replaced) == (1, 1)
    assert values(things.read(), "key", "amount") == [*zip("abcd", [2, 1, 3, 3])]


def test_mixed_puts_and_upserts_match_reference_dict_after_compaction(
    things, batch, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    expected = {"a": 1, "b": 1}
    for step, size in enumerate([3000, 9, 7, 5, 3, 1]):
        updates = {f"k{n}": step for n in range(size)} | {f"new{step}": step}
        updates_df = batch(*updates.items()).withColumn("mark", F.lit("m"))
        result = (
            things.upsert(updates_df)
            if step == 3
            else things.put(things.stage(updates_df))
        )
        assert result.replaced == len(updates.keys() & expected.keys())
        expected |= updates
        assert values(things.read(), "key", "amount") == sorted(expected.items())
        assert len(things.layers()) <= 3
