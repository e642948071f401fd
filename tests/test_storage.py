"""Test release publishing, multi-file mirror reads and intermediate storage."""

from contextlib import suppress
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, sha2, when

from rostrum import FlatMirror, Folder, ReleaseStore, SchemaMismatch
from rostrum.plans import publishing
from rostrum.plans.inputs import get_temp_release_store
from rostrum.sources.filesystem import write_table
from rostrum.sources.mirror import read_parquet_strict
from rostrum.sources.release_store import is_clustered_by_file
from rostrum.sources.tables import read_version
from rostrum.sources.workspace import (
    run_concurrently,
    discard_materialized,
    materialize,
    get_checkpoint_root,
)
from tests import awkward_tables
from tests.support import assert_rows, settings, table


@pytest.fixture
def rows(spark):
    partitions = [
        ("0.1", "a"),
        ("0.10", "a"),
        ("0.10", "007"),
        ("0.10", ""),
        ("2/β*", "x=y/z%20*"),
    ]
    records = (
        {"row_id": i, "version": version, "file_name": name}
        for i, (version, name) in enumerate(partitions)
    )
    return table(spark, "statement_rows", *records)


@pytest.fixture
def store(spark, folder):
    return ReleaseStore(spark, folder.path)


def test_versions_and_file_names_round_trip_as_exact_strings(store, rows):
    store.publish_missing(rows)
    assert store.versions() == ["0.1", "0.10", "2/β*"]
    assert_rows(store.read_all().select(*rows.columns), rows.collect())
    for row in rows.collect():
        assert_rows(
            store.read(row.version, [row.file_name]).select("row_id"), [(row.row_id,)]
        )


def test_published_version_is_never_overwritten(store, rows):
    store.publish(rows.limit(1), "1")
    with pytest.raises(FileExistsError):
        store.publish(rows, "1")
    assert store.read("1").count() == 1


def test_publish_rejects_invalid_data_and_version_names(store, rows):
    with pytest.raises(SchemaMismatch, match="'title'.*missing"):
        store.publish(rows.drop("title"), "1")
    with pytest.raises(SchemaMismatch, match="'vdem'.*bigint, not int"):
        store.publish(rows.withColumn("vdem", col("row_id")), "1")
    with pytest.raises(ValueError, match="must not be empty or start"):
        store.publish(rows, "_hidden")
    with pytest.raises(ValueError, match="no rows"):
        store.publish(rows.limit(0), "1")
    assert store.versions() == []


def test_failed_write_leaves_no_partial_output(store, rows, folder):
    failing_df = rows.withColumn(
        "text", when(col("row_id") == 4, raise_error(lit("stopped"))).cast("string")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        store.publish(failing_df.coalesce(1), "1", clustered=True)
    assert store.versions() == [] and not list(Path(folder.path).rglob("*.parquet"))


def test_restart_completes_interrupted_publish(store, rows, folder):
    store.publish_missing(rows.filter("version = '0.1'"))
    rows.write.parquet(f"{folder.path}/_staging-of-a-killed-run")
    assert store.versions() == ["0.1"]
    for _ in range(2):
        store.publish_missing(rows)
        assert_rows(store.read_all().select(*rows.columns), rows.collect())


def test_large_country_partition_is_written_by_multiple_tasks(spark, store, rows):
    null_columns = {name: lit(None).cast(dtype) for name, dtype in rows.dtypes}
    overrides = {
        "row_id": col("id"),
        "file_name": lit("large"),
        "text": sha2(col("id").cast("string"), 256),
    }
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        store.publish(
            spark.range(20_000, numPartitions=4).withColumns(null_columns | overrides),
            "1",
        )
    assert len(store.read("1").inputFiles()) == 4


def test_existing_table_is_never_overwritten(spark, folder):
    write_table(spark.range(3), folder)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), folder)
    assert spark.read.parquet(folder.path).count() == 3


def test_exactly_one_concurrent_move_to_same_folder_succeeds(spark, tmp_path):
    barrier = Barrier(8)

    def try_commit(job):
        attempt, writer_id = job
        source = tmp_path / f"{attempt}-{writer_id}" / "version"
        source.mkdir(parents=True)
        (source / str(writer_id)).touch()
        barrier.wait(timeout=60)
        with suppress(FileExistsError):
            Folder(spark, source).move_to(Folder(spark, tmp_path / attempt))
            return str(writer_id)

    for attempt in "abcde":
        results = run_concurrently(
            spark,
            try_commit,
            [(attempt, writer_id) for writer_id in range(barrier.parties)],
        )
        assert [path.name for path in (tmp_path / attempt).rglob("*")] == [
            name for name in results if name
        ]


def test_read_parquet_strict_deduplicates_paths(spark, folder):
    write_table(spark.range(3), folder / "a.parquet")
    assert (
        read_parquet_strict(
            spark, [f"{folder.path}/a.parquet", f"file://{folder.path}//a.parquet/"]
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    "columns, bad_column",
    [
        (["1 AS n"], "text"),
        (["1L AS n", "'x' AS text"], "n"),
        (["'x' AS text", "1 AS n"], "text"),
        (["1 AS n", "'x' AS text", "2 AS more"], "more"),
    ],
)
def test_mirror_with_schema_mismatch_in_one_file_is_rejected(
    spark, folder, columns, bad_column
):
    mirror = FlatMirror(spark, folder.path)
    write_table(
        spark.range(2).selectExpr("1 AS n", "'abc' AS text"), folder / "1/a.parquet"
    )
    assert_rows(mirror.check("1"), [(True, 1, 2, 6, None, None)])
    write_table(spark.range(1).selectExpr(*columns), folder / "1/a-b.parquet")
    assert_rows(mirror.check("1"), [(False, 2, None, None, "a-b", bad_column)])
    with pytest.raises(SchemaMismatch):
        mirror.read("1")


@pytest.mark.parametrize(
    "odd_part", [{"n": [3]}, {"n": ["3"], "text": ["c"]}, {"text": ["c"], "n": [3]}]
)
def test_mirror_with_schema_mismatch_in_one_part_file_is_rejected(
    spark, tmp_path, odd_part
):
    valid_part = {"n": [1], "text": ["a"]}
    for name, parts in {
        "a": [valid_part, valid_part],
        "b": [valid_part, odd_part, valid_part],
    }.items():
        (tmp_path / "1" / f"{name}.parquet").mkdir(parents=True)
        for i, part in enumerate(parts):
            pq.write_table(
                pa.table(part), tmp_path / "1" / f"{name}.parquet" / f"part-{i}.parquet"
            )
    assert_rows(
        FlatMirror(spark, str(tmp_path)).check("1").select("accepted", "bad_file"),
        [(False, "b")],
    )


def test_suffixed_full_corpus_file_is_not_treated_as_country_file(spark, tmp_path):
    (tmp_path / "1").mkdir()
    for name, texts in {
        "a": ["x"],
        "fullerland": ["y"],
        "full_corpus": list("xyz"),
    }.items():
        pq.write_table(pa.table({"text": texts}), tmp_path / "1" / f"{name}.parquet")
    mirror = FlatMirror(spark, str(tmp_path))
    assert_rows(mirror.read("1"), zip("xyz"))
    assert_rows(
        mirror.statement_rows("1").drop("row_id"), [("a", "x"), ("fullerland", "y")]
    )
    pq.write_table(pa.table({"text": ["x"]}), tmp_path / "1" / "full.parquet")
    with pytest.raises(ValueError, match="several full files"):
        mirror.read("1", ["a"])


@pytest.mark.parametrize(
    "job", [publishing.publish_release, publishing.export_flat_release]
)
@pytest.mark.parametrize("damage", ["missing", "renamed", "retyped"])
@pytest.mark.parametrize("in_one_part", [False, True])
def test_source_with_schema_mismatch_is_not_published(
    spark, rows, tmp_path, folder, job, damage, in_one_part
):
    invalid_dfs = {
        "missing": rows.drop("text"),
        "renamed": rows.withColumnRenamed("text", "body"),
        "retyped": rows.withColumn("text", col("row_id")),
    }
    (tmp_path / "statement_rows.parquet").mkdir()
    for i, part_df in enumerate([rows] * in_one_part + [invalid_dfs[damage]]):
        pq.write_table(
            part_df.toArrow(), tmp_path / "statement_rows.parquet" / f"part-{i}.parquet"
        )
    with pytest.raises(SchemaMismatch, match="'text'"):
        job(spark, str(tmp_path), folder.path)
    assert not list(Path(folder.path).rglob("*.parquet"))


def test_source_partitioned_by_version_is_published(spark, rows, tmp_path, folder):
    rows.write.partitionBy("version").parquet(str(tmp_path / "statement_rows.parquet"))
    publishing.publish_release(spark, str(tmp_path), folder.path)
    assert_rows(
        ReleaseStore(spark, f"{folder.path}/releases").read_all().select(*rows.columns),
        rows.collect(),
    )


def test_release_round_trips_through_export_and_import(spark, data_dir, tmp_path):
    folder = f"{tmp_path}/a 100% odd folder"
    publishing.export_flat_release(spark, data_dir, folder)
    with pytest.raises(FileExistsError):
        publishing.export_flat_release(spark, data_dir, folder)
    publishing.import_flat_mirror(spark, f"{folder}/mirror", folder)

    original_df = read_version(spark, data_dir)
    imported_df = ReleaseStore(spark, f"{folder}/releases").read("1.0.0")
    sorted_rows = [
        df.orderBy("file_name", "row_id").drop("row_id").collect()
        for df in (original_df, imported_df)
    ]
    assert sorted_rows[0] == sorted_rows[1]
    assert imported_df.select("row_id").distinct().count() == original_df.count()


def test_mirror_decodes_file_names_and_preserves_row_order(spark, tmp_path):
    (tmp_path / "1").mkdir()
    for name, texts in {
        "são virel": list("zyx"),
        "b": ["w"],
        "full": list("wxyz"),
    }.items():
        pq.write_table(
            pa.table({"text": texts}),
            tmp_path / "1" / f"{quote(name)}.parquet",
            row_group_size=2,
        )
    rows = (
        FlatMirror(spark, f"file://{tmp_path}")
        .statement_rows("1")
        .orderBy("file_name", "row_id")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        ("b", "w"),
        *(("são virel", text) for text in "zyx"),
    ]


def test_is_clustered_by_file_requires_contiguous_file_rows(spark):
    df = spark.range(8_000, numPartitions=8).withColumn("version", lit("1"))
    assert is_clustered_by_file(df.withColumn("file_name", expr("id div 200")))
    assert not is_clustered_by_file(df.withColumn("file_name", expr("id % 40")))


def test_temp_release_store_refreshes_when_source_table_changes(spark, tmp_path):
    for n_rows in (1, 2):
        rows = [{"row_id": i, "version": "1", "file_name": "a"} for i in range(n_rows)]
        awkward_tables.write(tmp_path, {"statement_rows": rows})
        assert get_temp_release_store(spark, str(tmp_path)).read("1").count() == n_rows


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_root = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    assert all(
        checkpoint_root.path in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_discard_deletes_only_materialized_tables(spark, folder):
    materialized_df = materialize(spark.range(3))
    external_df = write_table(spark.range(3), folder)
    path = Folder(spark, materialized_df.inputFiles()[0])
    discard_materialized(materialized_df, external_df)
    assert not path.exists() and external_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
