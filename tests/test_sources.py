import pytest
from pyspark.sql import functions as F

from ledgerhound.jobs.analysis import (
    write_fraud_analysis,
    ingest_export,
    load_exports,
    profile_transactions,
)
from ledgerhound.operators.profile import describe_columns
from ledgerhound.plans import tables
from ledgerhound.sources import storage
from ledgerhound.sources.csv_files import parse_exports
from ledgerhound.sources.file_outputs import FileOutputs
from ledgerhound.sources.folder_files import describe_files, list_files
from ledgerhound.sources.sinks import write_csv, write_csv_per_group
from ledgerhound.sources.stored_table import StoredTable
from ledgerhound.sources.transactions import load_transactions
from tests import awkward
from tests.support import (
    assert_same_rows,
    data_folder,
    plan_of,
    read_csv_output,
    settings,
    work_done,
)


def test_csv_columns_are_matched_by_name_and_unknown_columns_pass_through(
    spark, tmp_path
):
    path = tmp_path / "export [1].CSV"
    path.write_text(
        'isFraud,memo.text,amount,isFlaggedFraud,type,step\n1,"a, ""b""",1.0E7,0, X ,3\nNA,,NaN,1,null,\n'
    )
    loaded_df = load_transactions(spark, path)
    assert loaded_df.schema.simpleString() == (
        "struct<tx_id:bigint,isFraud:int,memo.text:string,amount:double,type:string,step:bigint>"
    )
    assert_same_rows(
        loaded_df, [(0, 1, 'a, "b"', 1e7, " X ", 3), (1, None, None, None, None, None)]
    )


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_generated_ids_follow_file_order_regardless_of_split_size(
    spark, tmp_path, block_bytes
):
    input_dir = tmp_path / "parts.csv"
    input_dir.mkdir()
    for name, steps in {"a": range(30), "b": range(30, 300)}.items():
        (input_dir / name).write_text(
            "step,isFraud\n" + "".join(f"{step},0\n" for step in steps)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        filtered_df = (
            load_transactions(spark, input_dir)
            .filter("step >= 20")
            .select("tx_id", "step")
        )
        assert_same_rows(filtered_df, [(step, step) for step in range(20, 300)])


def test_generated_ids_are_stable_when_split_size_changes_after_load(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("step,isFraud\n" + "".join(f"{step},0\n" for step in range(3000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 7000}):
        loaded_df = load_transactions(spark, path).select("tx_id", "step")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert_same_rows(loaded_df, [(step, step) for step in range(3000)])


def test_ingest_without_ids_keeps_duplicate_and_incomplete_rows(spark, tmp_path):
    rows = [awkward.transaction(0, step=step) for step in (4, None, 1, 4)]
    awkward.create_dataframe(spark, rows).drop("tx_id").coalesce(1).write.parquet(
        f"{tmp_path}/export.parquet"
    )
    ingested_df = ingest_export(spark, f"{tmp_path}/export.parquet").select(
        "row_no", "is_complete", "time_since_last_tx"
    )
    assert_same_rows(
        ingested_df, [(1, True, 3.0), (2, False, None), (3, True, 1.5), (4, True, 0.0)]
    )


def test_fraud_analysis_scans_the_table_at_most_eight_times(spark, tmp_path):
    history_df = tables.history(spark, data_folder("sf0.01"))
    with work_done(spark, tmp_path / "log") as metrics:
        write_fraud_analysis(history_df, f"{tmp_path}/out").collect()
    assert 0 < metrics["read"] <= 8 * history_df.count()


def test_profiling_scans_the_table_at_most_five_times(spark, tmp_path):
    history_df = tables.history(spark, data_folder("sf0.01"))
    with work_done(spark, tmp_path / "log") as metrics:
        profile_transactions(history_df, f"{tmp_path}/out").collect()
    assert 0 < metrics["read"] // history_df.count() <= 5


def test_profiling_handles_empty_and_non_numeric_tables(spark):
    categorical_df = spark.createDataFrame([("a",), ("a",), (None,)], "count string")
    assert_same_rows(
        describe_columns(categorical_df),
        [("count", "categorical", "string", 3, 1, 1, 2, *[None] * 7)],
    )
    empty_df = spark.createDataFrame([], "amount double")
    assert_same_rows(
        describe_columns(empty_df),
        [("amount", "numeric", "double", 0, 0, 0, 0, *[None] * 7)],
    )


def test_loaded_transactions_round_trip_through_parquet(spark, awkward_data, tmp_path):
    loaded_df = tables.history(spark, awkward_data)
    loaded_df.write.parquet(f"{tmp_path}/again.PARQUET")
    assert_same_rows(load_transactions(spark, f"{tmp_path}/again.PARQUET/"), loaded_df)


def test_filters_and_projections_are_pushed_down_to_parquet_scan(spark, awkward_data):
    plan = plan_of(
        tables.history(spark, awkward_data).filter("isFraud = 1").select("step")
    )
    assert "EqualTo(isFraud,1)" in plan
    assert "ReadSchema: struct<step:bigint,isFraud:int>" in plan


def test_loader_rejects_invalid_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_transactions(spark, tmp_path / "absent.csv")
    (tmp_path / "rows.json").write_text("{}")
    with pytest.raises(ValueError, match="extension"):
        load_transactions(spark, tmp_path / "rows.json")
    (tmp_path / "unlabelled.csv").write_text("step,amount\n1,pending\n")
    with pytest.raises(ValueError, match="isFraud"):
        load_transactions(spark, tmp_path / "unlabelled.csv")
    with pytest.raises(Exception, match="amount must be a double, got: pending"):
        load_transactions(spark, tmp_path / "unlabelled.csv", labelled=False).collect()


def test_each_rejected_export_is_reported_with_its_reason(
    spark, awkward_data, tmp_path
):
    load_exports(
        tables.read_raw_table(spark, awkward_data, tables.INBOX_TABLE), str(tmp_path)
    )
    reasons = {
        row["path"]: row["reason"]
        for row in read_csv_output(tmp_path / "refused_files.csv")
    }
    assert reasons == {
        **dict.fromkeys(["null.csv", "empty.csv", "blank.csv"], "there is no header"),
        **dict.fromkeys(
            ["quoted.csv", "no header.csv", "lower.csv", "semicolons.csv"],
            "the header lacks isFraud",
        ),
        **dict.fromkeys(
            ["padded number.csv", "fractional step.csv", "huge step.csv"],
            "row 1 has an unreadable step",
        ),
        "twice.csv": "the header repeats a column name",
        "open header.csv": "the header has broken quoting",
        "surplus.csv": "row 2 has more fields than the header",
        "open quote.csv": "row 2 has broken quoting",
        "stray quote.csv": "row 1 has broken quoting",
        "suffixed amount.csv": "row 1 has an unreadable amount",
    }


def test_files_on_disk_parse_the_same_as_inline_content(spark, tmp_path):
    files = [
        file
        for file in awkward.inbox_rows()
        if file["content"] and "/" not in file["path"]
    ]
    contents = {file["path"].replace("é", "e"): file["content"] for file in files}
    contents |= dict.fromkeys(
        ["a+b %20 [c].csv", "_a:b.csv", ".hidden.csv"], contents["memo.csv"]
    ) | {"zero.csv": ""}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    files_df = describe_files(spark, str(tmp_path), list_files(spark, str(tmp_path)))
    inline_df = files_df.drop("location").join(
        spark.createDataFrame(contents.items(), "path string, content string"), "path"
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = parse_exports(files_df)
    expected = parse_exports(inline_df)
    assert actual.verdicts.count() == len(contents)
    assert_same_rows(
        actual.verdicts, expected.verdicts.select(*actual.verdicts.columns)
    )
    assert_same_rows(actual.rows, expected.rows)


def test_write_csv_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "report.csv").write_text("someone else's")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "report")
    assert (tmp_path / "report.csv").read_text() == "someone else's"


def test_rerun_archives_previous_output_and_failed_run_leaves_it_intact(
    spark, tmp_path
):
    output_dir = tmp_path / "out [1] 100%20+"
    write_csv(spark.range(1, 2), str(output_dir), "report")
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(1).select(
                F.raise_error(F.lit("lost")).cast("long").alias("id")
            ),
            str(output_dir),
            "report",
        )
    assert read_csv_output(output_dir / "report.csv") == [{"id": "1"}]
    write_csv(spark.range(2, 3), str(output_dir), "report")
    assert read_csv_output(output_dir / "report.csv") == [{"id": "2"}]
    assert [
        read_csv_output(archived)
        for archived in output_dir.glob("_replaced/*/report.csv")
    ] == [[{"id": "1"}]]


def test_overwriting_a_group_archives_its_previous_output(spark, tmp_path):
    for rows in ([(0, "first"), (1, "first")], [(1, "second")], []):
        write_csv_per_group(
            spark.createDataFrame(rows, "batch int, run string"),
            str(tmp_path),
            "batches",
            "batch",
        )
    outputs = [
        *sorted(tmp_path.glob("batches/output=*")),
        *tmp_path.glob("_replaced/*/batches/*"),
    ]
    runs = [
        (row["batch"], row["run"])
        for output in outputs
        for row in read_csv_output(output)
    ]
    assert runs == [("0", "first"), ("1", "second"), ("1", "first")]


def test_filesystem_lookups_do_not_grow_with_group_count(spark, tmp_path, monkeypatch):
    original_resolve = storage.resolve
    paths = []
    lookup_counts = {}
    monkeypatch.setattr(
        storage,
        "resolve",
        lambda session, path: paths.append(path) or original_resolve(session, path),
    )
    for num_groups in 2, 12:
        output_dir = tmp_path / f"out [{num_groups}]"
        paths.clear()
        for _ in range(2):
            write_csv_per_group(
                spark.range(num_groups), str(output_dir), "batches", "id"
            )
        lookup_counts[num_groups] = len(paths)
        assert (
            len(list(output_dir.glob("batches/output=*")))
            == len(list(output_dir.glob("_replaced/*/batches/*")))
            == num_groups
        )
    assert lookup_counts[2] == lookup_counts[12]


def test_file_outputs_round_trip_after_replay_and_config_change(spark, tmp_path):
    output_dir = tmp_path / "out [1] 100%20+"
    sizes = {1: 0, 2: 8, 3: 50}
    names = {1: "é" * 300, 2: "a b:é.csv", 3: "a b:é.csv"}
    outputs_df = spark.createDataFrame(
        [(file_id, names[file_id], size, "text") for file_id, size in sizes.items()],
        "file_id long, output_name string, data_rows long, header string",
    )
    # Omit every row of one part file, as happens when those rows are incomplete.
    rows = [
        (file_id, n, f"é {n}")
        for file_id, size in sizes.items()
        for n in range(size, 0, -1)
        if not 8 < n <= 16
    ]
    file_outputs = FileOutputs(spark, str(output_dir))
    with settings(
        spark,
        {
            "spark.ledgerhound.maxTaskRows": 8,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        },
    ):
        for _ in range(2):
            parts = file_outputs.write(
                outputs_df,
                spark.createDataFrame(rows, "file_id long, row_no long, line string"),
            )
    assert [
        len(list((output_dir / str(file_id)).rglob("*-*"))) for file_id in sizes
    ] == [1, 1, 7]
    assert len(list((output_dir / "_replaced").rglob("part-*"))) == 9
    written_lines = [
        row["text"] for row in read_csv_output(output_dir / "3" / names[3])
    ]
    assert written_lines == [line for file_id, _, line in sorted(rows) if file_id == 3]
    assert_same_rows(
        file_outputs.read(parts), [(file_id, line) for file_id, _, line in rows]
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 600, numPartitions=8).withColumn(
        "batch", (F.col("id") % 100 == 0).cast("int")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv_per_group(df, str(tmp_path), "batches", "batch")
    skewed_dir, small_dir = (
        tmp_path / "batches" / f"output={batch}.csv" for batch in (0, 1)
    )
    assert (len(read_csv_output(skewed_dir)), len(read_csv_output(small_dir))) == (
        594,
        6,
    )
    assert (
        len(list(skewed_dir.glob("part-*"))) > len(list(small_dir.glob("part-*"))) == 1
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "value string, key int")


@pytest.mark.parametrize("fan_in", [1, 16])
def test_upsert_inserts_updates_and_deletes(spark, tmp_path, pairs, fan_in):
    table = StoredTable(spark, str(tmp_path), ("key",), fan_in)
    table.upsert(pairs(("a", 1), ("b", 2), ("c", 3)))
    table.upsert(pairs((None, 1), ("d", 4)), removed=pairs(("", 2), ("", 3)))
    table.upsert(pairs(("again", 2)), removed=pairs(("", 4)))
    table.upsert(pairs())
    assert_same_rows(table.read(), [(None, 1), ("again", 2)])
    assert_same_rows(table.read(before=2), [(None, 1), ("d", 4)])


def test_appends_are_compacted_in_tiers_and_old_version_directories_are_not_listed(
    spark, tmp_path, pairs, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), fan_in=2)
    versions = [0, 1, 2, 3, 300, 600, 1023, 1024, 1025, 1026]
    for version in versions:
        table.append(pairs(("row", version)).coalesce(1), version)
    assert_same_rows(
        table.read(before=301), [("row", version) for version in versions[:5]]
    )
    list_calls = []
    original_matching = storage.matching
    monkeypatch.setattr(
        storage,
        "matching",
        lambda *args: list_calls.append(args[1:]) or original_matching(*args),
    )
    df = table.read()
    assert_same_rows(df, [("row", version) for version in versions])
    assert len({path.rpartition("/")[0] for path in df.inputFiles()}) == 3
    assert [
        directory[-1] for directory, pattern in list_calls if pattern.startswith("v")
    ] == ["4", "3"]


def test_failed_write_is_not_committed_and_rewriting_a_version_replaces_it(
    spark, tmp_path, pairs
):
    table = StoredTable(spark, str(tmp_path))
    table.append(pairs(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.append(
            pairs(("b", 2)).withColumn(
                "value", F.raise_error(F.lit("lost")).cast("string")
            )
        )
    assert table.next_version() == 1
    table.append(pairs(("first attempt", 2)), version=1)
    table.append(pairs(("second attempt", 2)), version=1)
    assert_same_rows(table.read(), [("a", 1), ("second attempt", 2)])
