"""Tests for parallel reads and writes of large CSV and JSON files. All names and malformed inputs are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import RESULTS_HEADER
from tests.support import assert_same_rows, run_sql, stopping_at_commit
from touchline.cli import main
from touchline.concurrency import map_concurrently
from touchline.operators.deliveries import check_named_result_lines
from touchline.operators.profiling import profile_columns
from touchline.plans.ingest import MULTILINE_RESULTS_INGESTION, export_results
from touchline.plans.serving import (
    TEAM_STATE_OUTPUT,
    get_team_state_path,
    write_team_state,
)
from touchline.queries.history import read_valid_matches
from touchline.queries.ingestion import ingest_goalscorers_csv, load_profile
from touchline.queries.serving import TEAM_SNAPSHOT_SQL
from touchline.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS
from touchline.settings import MAX_RECORD_BYTES
from touchline.sources import records
from touchline.sources.filesystem import locate
from touchline.sources.formats import read_snapshot_members
from touchline.sources.single_file import merge_files_with_concat, write_single_file
from touchline.sources.tables import read_table
from touchline.sources.text_files import read_csv_records

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def random_texts(count, alphabet):
    rng = random.Random(8)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.fixture
def splits_read(configure, monkeypatch):
    """Record the number of input splits in each file read, then restore the default split size for later steps."""
    original_place_chunks = records._place_chunks
    split_counts = []

    def count_splits(chunks_df):
        configure({MAX_PARTITION_BYTES_CONF: 2**27})
        split_counts.append(chunks_df.select("split").distinct().count())
        return original_place_chunks(chunks_df)

    monkeypatch.setattr(records, "_place_chunks", count_splits)
    return split_counts


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(2**27, 10_000), (997, 10_000), (331, 2)]
)
def test_csv_records_match_serial_reader_for_any_split_size(
    spark, configure, splits_read, tmp_path, split_bytes, batch_rows
):
    text = (
        "a,b\n"
        + "".join(random_texts(900, [*'",,\n\né', ',"', "\r\n"]))
        + '\n,"'
        + "long\n" * 300
        + '"\nend'
    )
    lines = io.StringIO(text, newline="\n").readlines()
    reader = csv.reader(lines)
    start_line = 0
    expected = []
    for record_no, _ in enumerate(reader):
        raw_record = (
            "".join(lines[start_line : reader.line_num])
            .removesuffix("\n")
            .removesuffix("\r")
        )
        expected.append((1, record_no, start_line + 1, raw_record))
        start_line = reader.line_num
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "b.csv").write_text('"never\nclosed')

    configure(
        {MAX_PARTITION_BYTES_CONF: split_bytes, ARROW_BATCH_SIZE_CONF: batch_rows}
    )
    assert_same_rows(
        read_csv_records(spark, str(tmp_path)), [*expected, (2, 0, 1, '"never\nclosed')]
    )
    assert splits_read[0] > len(text) // split_bytes


def test_exported_file_is_ingested_exactly_once_and_profiled_on_write(
    spark, odd_data, odd_tables, output_dir
):
    path = export_results(spark, odd_data, output_dir)
    csv_literals = {"None": "", "True": "TRUE", "False": "FALSE"}
    expected_rows = [
        [csv_literals.get(text, text) for text in map(str, row[1:])]
        for row in sorted(odd_tables["match_results"])
    ]
    with open(path, encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [RESULTS_HEADER.split(","), *expected_rows]

    with stopping_at_commit(MULTILINE_RESULTS_INGESTION.name):
        MULTILINE_RESULTS_INGESTION.load_folder(spark, path, output_dir)
    MULTILINE_RESULTS_INGESTION.load_folder(spark, path, output_dir)
    accepted_df = MULTILINE_RESULTS_INGESTION.load_folder(spark, path, output_dir)
    rejected_rows = (
        MULTILINE_RESULTS_INGESTION.open_store(spark, output_dir)
        .read("quarantine")
        .collect()
    )
    assert accepted_df.count() + len(rejected_rows) == len(expected_rows)
    assert all(
        (row.city or "") == expected_rows[row.record_no - 1][6]
        for row in accepted_df.collect()
    )
    assert all(
        next(csv.reader([row.raw_line])) in expected_rows for row in rejected_rows
    )

    totals = accepted_df.agg(
        F.count("*"),
        F.lit(len(rejected_rows)),
        F.min("match_date"),
        F.max("match_date"),
    ).first()
    column_profiles = profile_columns(
        accepted_df.drop("file_id", "record_no", "line_no")
    ).collect()
    assert_same_rows(
        MULTILINE_RESULTS_INGESTION.report(spark, output_dir),
        [(*profile, *totals) for profile in column_profiles],
    )


def test_load_profile_matches_profile_of_ingested_rows(spark, odd_data):
    expected_df = profile_columns(
        ingest_goalscorers_csv(spark, odd_data).drop("file_id", "line_no")
    )
    assert_same_rows(
        load_profile(spark, odd_data)
        .filter("kind = 'goals'")
        .select(expected_df.columns),
        expected_df,
    )


def test_unescaped_quote_invalidates_only_its_own_record(
    spark, tmp_path, output_dir, capsys
):
    results_path = tmp_path / "results.csv"
    goals_path = tmp_path / "goals.csv"
    lines = [
        f"2020-01-01,{home},B,1,0,Cup,X,Y,TRUE"
        for home in ('O"Neill', '"Two\nLines"', "Plain")
    ]
    results_path.write_text("\r\n".join([RESULTS_HEADER, *lines]), newline="")
    goals_path.write_text(
        'team,date,scorer,penalty\n"Two\nLines",2020-01-01,Ana,TRUE\n'
    )
    main(
        [
            "load-csv",
            "--multiline",
            "--results",
            str(results_path),
            "--goals",
            str(goals_path),
            "--output",
            output_dir,
        ]
    )
    data_dir = capsys.readouterr().out.strip()
    assert_same_rows(
        read_table(spark, data_dir, "match_results")["seq", "home_team"],
        [(1, "Two\nLines"), (2, "Plain")],
    )
    assert read_table(spark, data_dir, "goalscorers").first().team == "Two\nLines"


def test_unclosed_quote_raises_before_oversized_record_is_assembled(
    spark, configure, tmp_path
):
    configure({MAX_RECORD_BYTES.key: 1000, ARROW_BATCH_SIZE_CONF: 50})
    (tmp_path / "cut.csv").write_text('header\nfine\n"cut' + "\nmore" * 1000)
    with pytest.raises(ValueError, match="record 2 of cut.csv leaves a quote open"):
        read_csv_records(spark, str(tmp_path))


@pytest.mark.parametrize(
    "layout", [{"separators": ",:"}, {"indent": 1, "ensure_ascii": False}]
)
def test_single_json_object_is_read_in_parallel(
    spark, configure, splits_read, tmp_path, layout
):
    names = dict.fromkeys(
        [*random_texts(150, '}}{""\\,: \né 🦁'), "}" * 2000, '": {"elo": 1}, "']
    )
    document = {
        name: {"note": name, "elo": float(member_no)}
        for member_no, name in enumerate(names, 1)
    }
    (tmp_path / "teams.json").write_text(
        json.dumps(document, **layout), encoding="utf-8-sig"
    )
    configure({MAX_PARTITION_BYTES_CONF: 701})
    members = (
        read_snapshot_members(spark, str(tmp_path / "teams.json"))
        .orderBy("member_no")
        .collect()
    )
    assert [(row.team, json.loads(row.entry)) for row in members] == list(
        document.items()
    )
    assert (
        all(row.elo == row.member_no and row.pen_share is None for row in members)
        and splits_read[0] > 10
    )


def test_malformed_snapshot_json_is_rejected(spark, tmp_path):
    malformed_documents = [
        "",
        "{",
        '{"a": {}',
        '{"a": {}\n',
        '{"a": {}, "b',
        '{"a": {}}}',
        '{"a": 1}',
        '{"a": {"b": {}}}',
        "{}{}",
    ]

    def assert_rejected(index):
        (tmp_path / f"{index}.json").write_text(malformed_documents[index])
        with pytest.raises(ValueError, match="not one whole JSON object"):
            read_snapshot_members(spark, str(tmp_path / f"{index}.json"))

    map_concurrently(spark, assert_rejected, range(len(malformed_documents)))


def test_snapshot_export_is_single_document_replaced_atomically(
    spark, odd_data, empty_data, output_dir
):
    def read_published_json():
        return json.loads(
            Path(get_team_state_path(spark, output_dir)).read_text(encoding="utf-8")
        )

    members_df = write_team_state(spark, odd_data, output_dir)
    document = read_published_json()
    matches = sorted(
        read_valid_matches(spark, odd_data).collect(),
        key=lambda match: (match.match_date, match.seq),
    )
    assert list(document) == list(
        dict.fromkeys(
            team for row in matches for team in (row.home_team, row.away_team)
        )
    )
    assert all(tuple(entry) == SNAPSHOT_COLUMNS for entry in document.values())
    assert [
        (row.team, json.loads(row.entry))
        for row in members_df.sort("member_no").collect()
    ] == list(document.items())
    assert_same_rows(
        members_df.select(SNAPSHOT_SCHEMA.names),
        run_sql(odd_data, TEAM_SNAPSHOT_SQL)[1],
    )
    assert "🦁" in Path(get_team_state_path(spark, output_dir)).read_text(
        encoding="utf-8"
    )

    with stopping_at_commit(TEAM_STATE_OUTPUT):
        write_team_state(spark, empty_data, output_dir)
    assert read_published_json() == document
    assert (
        write_team_state(spark, empty_data, output_dir).collect() == []
        and read_published_json() == {}
    )


def test_part_files_are_merged_on_local_and_non_local_filesystems(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.elsewhere.link./data", tmp_path.as_uri()
    )
    df = spark.range(500).repartition(3)
    line_col = F.col("id").cast("string")
    for path in ("viewfs://elsewhere/data/streamed", f"{tmp_path}/copied"):
        write_single_file(df, line_col, ["id"], path, "first\n", "last")
        with pytest.raises(FileExistsError):
            write_single_file(df, line_col, ["id"], path)
    expected = "\n".join(["first", *map(str, range(500)), "last"])
    file_contents = {file.name: file.read_text() for file in tmp_path.glob("[a-z]*")}
    assert file_contents == {"streamed": expected, "copied": expected}

    (filesystem, merged_path), *part_files = (
        locate(spark, f"{tmp_path}/{name}") for name in ("both", "streamed", "copied")
    )
    merge_files_with_concat(
        spark,
        filesystem.getRawFileSystem(),
        [path for _, path in part_files],
        merged_path,
    )
    assert (tmp_path / "both").read_text() == expected * 2


def test_records_from_single_file_are_validated_in_parallel(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    # AQE would coalesce an input this small into one partition regardless of the partitioning key.
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    input_path = tmp_path / "results.csv"
    input_path.write_text(
        f"{RESULTS_HEADER}\n" + "2020-01-01,A,B,1,0,Cup,City,Country,FALSE\n" * 800
    )
    validated_df = check_named_result_lines(read_csv_records(spark, str(input_path)))
    partition_counts = (
        validated_df.groupBy(F.spark_partition_id(), "reason").count().collect()
    )
    assert sum(row["count"] for row in partition_counts if row.reason is None) == 800
    assert max(row["count"] for row in partition_counts) <= 200
