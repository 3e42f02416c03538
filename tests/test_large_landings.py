"""Tests for landed files too large for one task's memory or too numerous for the driver. All data is synthetic."""

import gzip
import tracemalloc
from pathlib import Path

from landfall.plans.exchange.exports import EXPORTS, read_weather_tree
from landfall.schemas import INT, STRING, build_struct
from landfall.sources import files, storage, text_files
from landfall.sources.csv_files import read_csv_by_name
from landfall.sources.files import Files
from landfall.sources.task_files import put_file
from landfall.sources.text_files import (
    build_file_manifest,
    read_keyed_texts,
    write_files,
)
from tests.helpers import (
    MONDAY,
    TUESDAY,
    assert_same_rows,
    write_source,
    write_text_files,
)

NOTE_SCHEMA = build_struct(id=INT, text=STRING)


def test_many_files_are_opened_only_on_executors_and_scanned_in_batches(
    spark, tmp_path, monkeypatch
):
    contents = {
        f"{n}/notes.csv": (
            f"id,text\n{n},x\n" if n % 2 else f"\ufefftext,id\r\nx,{n}\r\n"
        )
        for n in range(40)
    }
    root = write_text_files(
        tmp_path,
        contents | {"empty.csv": "", "_old/a.csv": "id\n-1\n", "1/.b.csv": "id\n-2\n"},
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\ntext,id\nx,40\n"))
    monkeypatch.delattr(storage, "first_line")
    monkeypatch.setattr(files, "FILES_PER_SCAN", 16)
    df = read_csv_by_name(Files.under(spark, root), NOTE_SCHEMA, ["id"]).select(
        "id", "text", "file_path"
    )
    assert_same_rows(
        df, [(n, "x", path) for n, path in enumerate([*contents, "packed.csv.gz"])]
    )
    assert not [path for path in df.inputFiles() if ".csv" in path]


def test_reads_files_from_hadoop_only_file_system(spark, tmp_path):
    root = write_text_files(
        tmp_path,
        {f"{n}/notes.csv": f"id\n{n}\n" for n in range(40)} | {"other.csv": "id\n-1\n"},
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.notes.link./in", f"file://{root}"
    )
    landed_files = Files.under(spark, "viewfs://notes/in", names=["notes.csv"])
    assert_same_rows(
        read_csv_by_name(landed_files, NOTE_SCHEMA).select("id"),
        [(n,) for n in range(40)],
    )


def test_small_text_files_are_read_into_few_partitions_without_driver_listing(
    spark, tmp_path
):
    contents = {f"{n % 9}/en.{n}": f" text {n}\r\n" for n in range(1000)}
    root = write_text_files(
        tmp_path, contents | {"en.1000": "", "_old/en.1001": "x", "fr.1": "x"}
    )
    df = read_keyed_texts(spark, root, r"en\.(\d+)$")
    assert_same_rows(df, [(str(n), text) for n, text in enumerate(contents.values())])
    assert df.rdd.getNumPartitions() <= 8 and len(df.inputFiles()) <= 8


def test_worker_memory_is_bounded_when_writing_large_files(spark, output, monkeypatch):
    def record_peak_memory(file_system, base, path, _):
        put_file(
            file_system, base, path, [str(tracemalloc.get_traced_memory()[1]).encode()]
        )
        tracemalloc.start()
        if path == "149":
            tracemalloc.stop()

    monkeypatch.setattr(text_files, "put_file", record_peak_memory)
    large_files_df = spark.range(0, 150, 1, 1).selectExpr(
        "string(id) AS path", "repeat(id % 10, 1000000) AS content"
    )
    write_files(large_files_df, output)
    assert 1 << 20 < int(Path(output, "149").read_text()) < 32 << 20


def test_weather_tree_is_written_on_executors_summarised_in_batches_and_fully_overwritten(
    spark, tmp_path, monkeypatch
):
    def export_and_verify(name, city_ids):
        readings = [
            {"city_id": city_id, "reading_date": day}
            for city_id in city_ids
            for day in (TUESDAY, MONDAY)
        ]
        summary_df = read_weather_tree(
            spark, write_source(tmp_path / name, daily_weather=readings), str(tmp_path)
        )
        assert_same_rows(
            summary_df,
            [(city_id, 2, MONDAY, TUESDAY, 0, None, None) for city_id in city_ids],
        )
        assert not [path for path in summary_df.inputFiles() if path.endswith(".csv")]

    monkeypatch.setattr(files, "FILES_PER_SCAN", 16)
    export_and_verify("first", [-1, 2, None])
    assert [
        path.name for path in (tmp_path / EXPORTS).rglob("*") if path.is_file()
    ] == ["part-00000.csv"] * 3
    export_and_verify("second", [2, 3])


def test_manifest_is_built_in_few_partitions_without_driver_listing(spark, tmp_path):
    contents = {
        f"{'deep/' * (n % 3)}{n % 7} +%/{n}.json": "é" * n for n in range(1, 1000)
    } | {"top.json": "{}"}
    root = write_text_files(
        tmp_path,
        contents
        | {"empty.json": "", "_FINISHED.json": "{}", ".a.json": "{}", "a.xml": "x"},
    )
    manifest_df = build_file_manifest(spark, root, ".json")
    assert_same_rows(
        manifest_df, [(path, len(text.encode())) for path, text in contents.items()]
    )
    assert (
        manifest_df.rdd.getNumPartitions() <= 8 and len(manifest_df.inputFiles()) <= 8
    )
