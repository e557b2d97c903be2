"""Tests for reading, validating, numbering, storing and exporting measurement files."""

import gzip
from pathlib import Path

import numpy as np
import pytest

from clustermill import Bounds, Model, cluster_files, load_model, save_model
from clustermill.operators.classify import Classifier
from clustermill.operators.numbering import add_row_number
from clustermill.plans.files import load_bean_files
from clustermill.plans.files_sql import LOAD_BEAN_FILES
from clustermill.session import configured, create_small_df
from clustermill.sources import lines as text
from clustermill.sources import versioned
from clustermill.sources.folders import Folder
from clustermill.sources.tables import LINES_SCHEMA
from clustermill.sources.versioned import VersionedFolder, VersionedTable
from tests.helpers import assert_same_rows, collect_column

# Synthetic lines, some deliberately malformed, with their expected features or failure reason.
LINE_CASES = [
    ("1,2,a", [1, 2]),
    ("+5.,-.5,", [5, -0.5]),
    (" 1e2\t,\t2E-1 , padded ", [100, 0.2]),
    ('1e-999,007,"q"', [0, 7]),
    ("1,2,line\u2028separator", [1, 2]),
    ("", "blank"),
    (" \t ", "blank"),
    ("\u00a0", ("field_count", None)),
    ("1,2", ("field_count", None)),
    ('1,2,"a,b"', ("field_count", None)),
    ("1;2;a", ("field_count", None)),
    ("1," * 50_000 + "a", ("field_count", None)),
    ("length,width,kind", ("bad_number", 0)),
    ("-1e999,x,a", ("bad_number", 0)),
    *(
        (f"1,{field},a", ("bad_number", 1))
        for field in (
            "",
            ".",
            "NaN",
            "inf",
            "1e999",
            "1e",
            "1d",
            "0x10",
            "1 2",
            "--1",
            "\u0663",
        )
    ),
]


def write_files(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(content, newline="")
    return str(folder)


def test_every_line_is_classified_as_valid_blank_or_rejected(spark):
    rows = [("f", line_no, line) for line_no, (line, _) in enumerate(LINE_CASES)]
    parsed_df = text.parse_lines(create_small_df(spark, rows, LINES_SCHEMA))
    outcomes = [
        (row.line_no, row.features)
        for row in text.filter_valid_lines(parsed_df, 2).collect()
    ]
    outcomes += [
        (row.line_no, row[3:5])
        for row in text.filter_rejected_lines(parsed_df, 2).collect()
    ]
    outcomes += [
        (row.line_no, "blank") for row in parsed_df.filter(text.IS_BLANK).collect()
    ]
    assert sorted(outcomes) == [
        (line_no, outcome) for line_no, (_, outcome) in enumerate(LINE_CASES)
    ]
    labels = collect_column(text.filter_valid_lines(parsed_df, 2), "label", "line_no")
    assert labels == ["a", "", " padded ", '"q"', "line\u2028separator"]


def test_line_numbering_handles_splits_line_endings_and_compression(spark, tmp_path):
    large_file_lines = [f"{i},{i},label" for i in range(1, 2001)]
    contents = {"a b+%é.csv": "\n".join(large_file_lines), "z.txt": "x\r\n\r\ny\r\n"}
    folder = write_files(tmp_path / "in", contents)
    write_files(tmp_path / "in" / "late", {"z.txt": "w"})
    Path(folder, "m.csv.gz").write_bytes(gzip.compress(b"p\nq\n"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = sorted(text.read_lines(spark, folder).collect())
    expected = {
        "a b+%é.csv": large_file_lines,
        "late/z.txt": "w",
        "m.csv.gz": "pq",
        "z.txt": ["x", "", "y"],
    }
    assert lines == [
        (name, *line) for name in expected for line in enumerate(expected[name], 1)
    ]


def test_line_numbers_are_stable_when_split_size_changes_after_read(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"f.csv": "\n".join(map(str, range(1, 5_001)))}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = text.read_lines(spark, folder)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "6000"}):
        assert sorted(lines_df.collect()) == [
            ("f.csv", i, str(i)) for i in range(1, 5_001)
        ]


def test_lines_round_trip_with_any_file_name(spark, tmp_path):
    names = ["", "_hidden", "../a b/é=%2F.csv.gz", "x" * 400]
    rows = [
        (name, line_no, line)
        for name in names
        for line_no, line in [(7, ""), (3, " a"), (3, " a")]
    ]
    text.write_lines(
        create_small_df(spark, [("stale", 1, "x")], LINES_SCHEMA), tmp_path
    )
    folder = text.write_lines(create_small_df(spark, rows, LINES_SCHEMA), tmp_path)
    assert [path.read_text() for path in Path(folder).glob("*/*.txt")] == [" a\n\n"] * 4
    expected = [
        (name, *line) for name in sorted(names) for line in [(1, " a"), (2, "")]
    ]
    assert sorted(text.read_lines(spark, tmp_path).collect()) == expected


def test_reads_single_file_and_empty_folder(spark, tmp_path):
    folder = write_files(tmp_path / "one", {"f.csv": "1,a"})
    assert text.read_lines(spark, f"{folder}/f.csv").collect() == [("f.csv", 1, "1,a")]
    assert text.read_lines(spark, write_files(tmp_path / "none", {})).collect() == []


def test_loading_from_folder_matches_loading_from_lines_table(
    spark, data_dir, duck, tmp_path
):
    contents = duck.sql("""
        SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no)
        FROM (SELECT DISTINCT * FROM bean_lines) GROUP BY file_name""")
    folder = write_files(tmp_path / "in", dict(contents.fetchall()))
    loaded_df = load_bean_files(spark, "unused", files=folder).drop("line_no")
    assert_same_rows(
        loaded_df, duck.sql(LOAD_BEAN_FILES).to_arrow_table().drop_columns("line_no")
    )


def test_row_numbers_follow_key_order_with_skewed_file_sizes(spark):
    df = spark.range(20_000, numPartitions=5).selectExpr(
        "IF(id % 10 < 7, 'big', concat('é', id % 100)) AS file_name",
        "-id * 1000003 AS line_no",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = sorted(add_row_number(df, text.LINE_KEY, "row_no").collect())
    assert numbered_rows == [
        (row_no, *row) for row_no, row in enumerate(sorted(df.collect()))
    ]


def test_labels_do_not_affect_predictions(spark, tmp_path):
    values = np.random.default_rng(1).normal(size=40)
    predictions = []
    for name, label_fn in [
        ("plain", lambda value: "x"),
        ("telling", lambda value: value > 0),
    ]:
        content = "\n".join(f"{value},{label_fn(value)}" for value in values)
        folder = write_files(tmp_path / name, {"f.csv": content})
        clustering = cluster_files(spark, folder, tmp_path / "out", k=3, seed=5)
        predictions.append(collect_column(clustering.results(), "prediction"))
    assert predictions[0] == predictions[1] and set(predictions[0]) == {0, 1, 2}


def test_long_delta_history_is_read_from_latest_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MANIFEST_EVERY", 4)
    folder = VersionedFolder(spark, tmp_path)
    version_numbers = list(range(990, 1_006))
    for number in version_numbers:
        with folder.publish(number, versioned.DELTA):
            pass
    listed_patterns = []
    list_names = Folder.names_descending
    monkeypatch.setattr(
        Folder,
        "names_descending",
        lambda f, p: listed_patterns.append(p) or list_names(f, p),
    )
    assert [version.number for version in folder.current()] == version_numbers
    assert len(listed_patterns) == 2 + 3
    assert folder.has(995) and not folder.has(1_006)
    assert listed_patterns[-1].endswith(f"/{1_006:012d}/*")


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = Model.of(
        [[1, 2], [3, 4.5]], Bounds(np.array([0.0, 2.0]), np.array([3.0, 2.0]))
    )
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    save_model(spark, tmp_path, Model.of([[9.0]]))
    assert load_model(spark, tmp_path)[1:] == (None, {}, [0])
    save_model(
        spark, tmp_path, Classifier(model, ["it's", None], [0.5, None]), {"k": 2}
    )
    saved = load_model(spark, tmp_path)
    assert saved.model.centroids.tolist() == [[1 / 3, 0], [1, 0]]
    assert saved.model.bounds.high.tolist() == [3, 2] and saved.parameters == {"k": "2"}
    assert (saved.classifier.classes, saved.classifier.confidences) == (
        ["it's", None],
        [0.5, None],
    )


def test_upserts_are_idempotent_and_survive_failures_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_DELTAS", 2)
    table = VersionedTable(spark, tmp_path, "name string, value int", key=["name"])
    assert table.read().collect() == []
    expected = {}
    for version, name in enumerate("abac"):
        updates_df = create_small_df(spark, [(name, version)], table.schema)
        table.upsert(updates_df, version)
        table.upsert(updates_df.selectExpr("name", "-1 AS value"), version)
        expected[name] = version
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [version.kind for version in table.current()] == ["full", "delta"]
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(1).selectExpr("string(raise_error('lost executor')) AS name")
        )
    assert dict(table.read().collect()) == expected
