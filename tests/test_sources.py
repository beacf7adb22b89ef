"""Tests for Parquet stores, keyed tables, history snapshots and CSV exports."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from metercast.plans.ingest import ingest_exports
from metercast.sources.exports import read_exports
from metercast.sources.keyed_table import KeyedTable
from metercast.sources.schemas import TABLES
from metercast.sources.snapshots import HistorySnapshots
from metercast.sources.stores import MissingColumnsError, ParquetStore
from tests.building import numbered, make_readings, table
from tests.comparing import to_sorted_pandas


def test_read_raises_on_missing_column(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    spark.range(1).toDF("method_id").write.parquet(store.path("forecast_methods"))
    with pytest.raises(MissingColumnsError, match="method_name"):
        store.read("forecast_methods")


def test_output_table_is_empty_until_first_append(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    Path(store.path("finished_requests"), "_temporary").mkdir(parents=True)
    assert store.read_written("finished_requests").count() == 0
    for _ in range(2):
        store.append(
            "finished_requests",
            spark.sql("SELECT true AS published, 7 AS request_id, 'x' AS other"),
        )
    assert store.read_written("finished_requests").collect() == [(7, True)] * 2


@pytest.fixture
def keyed(spark, tmp_path):
    schema = {"key": "bigint", "value": "string"}
    return KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["value"], compact_after=2, buckets=1
    )


def test_replace_overwrites_all_rows_for_key_across_compaction(spark, keyed):
    expected = {}
    for batch in ({1: "ab", 2: "c"}, {1: "d"}, {3: "e"}, {3: "fg"}):
        rows = [(key, value) for key, values in batch.items() for value in values]
        keyed.replace(spark.createDataFrame(rows, ["key", "value"]))
        expected |= batch
        assert sorted(keyed.read().collect()) == [
            (key, value) for key in expected for value in expected[key]
        ]
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 2


def test_single_key_read_and_compaction_skip_other_buckets(spark, keyed):
    replace(keyed, buckets=4).replace(
        spark.range(100).selectExpr("id AS key", "'first' AS value")
    )
    update_df = spark.sql("SELECT 7 AS key, 'later' AS value")
    files_before = set(keyed.read().inputFiles())
    bucket_files = set(keyed.read(near=update_df).inputFiles())
    assert (
        len({Path(file).parent for file in bucket_files}) == 1
        and len({Path(file).parent for file in files_before}) == 4
    )

    for _ in range(2):
        keyed.replace(update_df)
    (compacted_file,) = keyed.read(near=update_df).inputFiles()
    assert set(keyed.read().inputFiles()) == files_before - bucket_files | {
        compacted_file
    }
    assert sorted(keyed.read().collect()) == [
        (key, "later" if key == 7 else "first") for key in range(100)
    ]


def test_key_lookup_scan_size_stays_bounded_as_table_grows(spark, keyed):
    growing_table = replace(keyed, bucket_bytes=30_000, compact_after=16)
    bytes_read = []
    for start, end in ((0, 200), (200, 2000), (2000, 20_000)):
        growing_table.replace(
            spark.range(start, end).selectExpr(
                "id AS key", "sha2(string(id), 256) AS value"
            )
        )
        bucket_df = growing_table.read(near=spark.sql("SELECT 7 AS key"))
        assert bucket_df.where("key = 7").count() == 1
        bytes_read.append(
            sum(
                Path(file.removeprefix("file://")).stat().st_size
                for file in bucket_df.inputFiles()
            )
        )
    assert max(bytes_read) < 2 * 30_000 < 5 * bytes_read[0]

    growing_table.replace(
        spark.range(0, 20_000, 5000).selectExpr("id AS key", "'later' AS value")
    )
    counts = (
        growing_table.read()
        .selectExpr("count(*)", "count(DISTINCT key)", "count_if(value = 'later')")
        .first()
    )
    assert tuple(counts) == (20_000, 20_000, 4)


def test_single_large_key_does_not_trigger_repeated_bucket_splits(spark, keyed):
    for _ in range(3):
        replace(keyed, bucket_bytes=1000).replace(
            spark.range(500).selectExpr("1 AS key", "uuid() AS value")
        )
    assert {Path(file).parent.name for file in keyed.read().inputFiles()} == {
        "bucket=0"
    }


def test_loading_one_request_reads_only_its_bucket(spark, tmp_path):
    rows = [
        row
        for request_id in range(40)
        for row in make_readings("p", [request_id], request_id=request_id)
    ]
    history_df = table(spark, "predictive_input", numbered(rows))
    snapshots = HistorySnapshots(spark, tmp_path)
    assert len(snapshots.load(history_df, lambda: history_df).inputFiles()) > 4
    snapshot_df = snapshots.load(
        history_df.where("request_id = 5"), lambda: pytest.fail("The source was read")
    )
    assert len(snapshot_df.inputFiles()) == 1 and snapshot_df.select(
        "peak_kwh"
    ).collect() == [(5,)]


def test_export_is_split_across_partitions_when_multiline_is_disabled(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    columns = list(TABLES["reading_exports"])
    (tmp_path / "export.csv").write_text(
        "\n".join([",".join(columns), *(str(n) + "," * 12 for n in range(500))])
    )
    partition_sizes = (
        read_exports(spark, tmp_path, multi_line=False)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_sizes) > 2 and sum(size for _, size in partition_sizes) == 500


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.replace(spark.sql("SELECT 1 AS key, 'kept' AS value"))
    with pytest.raises(PySparkException):
        keyed.replace(
            spark.range(8).selectExpr(
                "id AS key", "if(id = 7, raise_error('lost'), 'new') AS value"
            )
        )
    assert keyed.read().collect() == [(1, "kept")]


def test_snapshots_read_source_only_for_missing_requests(spark, tmp_path):
    rows = make_readings("p", [1], request_id=1) + make_readings("p", [2], request_id=2)
    history_df = table(spark, "predictive_input", numbered(rows))
    updated_df = history_df.withColumn("peak_kwh", lit(9))
    snapshots = HistorySnapshots(spark, tmp_path)

    def load_peak_kwh(requests_df, read_source) -> list[float]:
        return list(
            to_sorted_pandas(
                snapshots.load(requests_df, read_source), "request_id"
            ).peak_kwh
        )

    assert load_peak_kwh(history_df.where("request_id = 1"), lambda: history_df) == [1]
    partial_write_dir = tmp_path / "version=0000000001-changes-0"
    partial_write_dir.mkdir()
    (partial_write_dir / "part-0.parquet").write_bytes(b"cut short")
    assert load_peak_kwh(history_df, lambda: updated_df) == [1, 9]
    assert load_peak_kwh(
        history_df.where("request_id = 2"), lambda: pytest.fail("The source was read")
    ) == [9]


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_export_rows_with_special_characters_round_trip(spark, tmp_path, line_ending):
    # Synthetic edge cases for CSV parsing.
    texts = [
        "a,b",
        '"',
        '""x"',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        '\\"',
        "#1",
        "\t007 ",
        " \U0001f50c",
    ]
    texts.append("x" * 50_000)
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(TABLES["reading_exports"]), lineterminator=line_ending
        )
        writer.writeheader()
        writer.writerows(
            {"unnamed_0": i, "pod_id": text, "nontou_kwh": text}
            for i, text in enumerate(texts)
        )
        writer.writerow(
            {
                "unnamed_0": 99,
                "reporting_month": "2025-03-09",
                "customer_id": "007",
                "pod_id": " p ",
            }
        )

    autodetected_pdf = to_sorted_pandas(
        read_exports(spark, tmp_path / "export.csv"), "unnamed_0"
    )
    assert list(autodetected_pdf.pod_id[:-1]) == [
        text.replace(line_ending, "\n") for text in texts
    ]

    sink = ParquetStore(spark, tmp_path / "out")
    ingest_exports(read_exports(spark, tmp_path / "export.csv", line_ending), sink)
    quarantined_pdf = to_sorted_pandas(sink.read("quarantined_readings"), "export_row")
    assert list(quarantined_pdf.pod_id) == list(
        quarantined_pdf.nontou_kwh
    ) == texts and set(quarantined_pdf.outcome) == {"bad_month"}
    (accepted_row,) = sink.read("accepted_readings").collect()
    assert (
        accepted_row.customer_id,
        accepted_row.pod_id,
        str(accepted_row.month_start),
    ) == ("007", "p", "2025-03-01")
