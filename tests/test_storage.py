"""Tests for the raw folder, versioned table sets and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import create_df, make_raw_lines, collect_sorted_rows
from voltledger.errors import ConcurrentRun, NothingCommitted, VoltledgerError
from voltledger.sources import raw_folder, scratch
from voltledger.sources.raw_folder import RawFolder
from voltledger.sources.tables import RAW_LINES
from voltledger.sources.versions import Layout, VersionedTableSet

EDGE_CASE_NAMES = [
    "",
    " padded ",
    "007",
    "a=b/c",
    "50%",
    "%41",
    "é+😀",
    "_hidden",
    "..",
    "x:y",
    "{a,b}*",
]
EDGE_CASE_NAMES += ["%", "%2F", "%%25", ".", "%.", ".hidden"]


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.mark.parametrize("block_bytes", [raw_folder.BLOCK_BYTES, 2000, 7])
def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, block_bytes):
    root = tmp_path / "raw [1]"
    long_file_lines = [
        "" if number % 7 == 0 else f"é line {number}" for number in range(2000)
    ]
    write_file(
        root / "Old Mill" / "long.jsonl", "\n".join(long_file_lines).encode() + b"\n"
    )
    write_file(root / "b" / "ends.jsonl", b"\xef\xbb\xbfone\r\n\r\nthree\rfour\xff")
    write_file(root / "b" / "empty.jsonl", b"")
    for ignored_path in ("b/c.jsonl.part", "b/deeper/d.jsonl", "top.jsonl"):
        write_file(root / ignored_path, b"unseen\n")

    folder = RawFolder(spark, root)
    actual = collect_sorted_rows(
        folder.lines(block_bytes), "site", "file_name", "line_no", "line"
    )
    mixed_ending_lines = ["\ufeffone", "", "three", "four\ufffd"]
    assert actual == [
        *[("Old Mill", "long.jsonl", *line) for line in enumerate(long_file_lines, 1)],
        *[("b", "ends.jsonl", *line) for line in enumerate(mixed_ending_lines, 1)],
    ]
    assert collect_sorted_rows(folder.files(), "file_name") == [
        "empty.jsonl",
        "ends.jsonl",
        "long.jsonl",
    ]


def test_edge_case_names_round_trip_without_path_traversal(spark, tmp_path):
    rows = [
        row
        for name in EDGE_CASE_NAMES
        for row in make_raw_lines("1", "2", site=name, name=f"{name}.jsonl")
    ]
    lines_df = create_df(spark, RAW_LINES, rows)
    folder = RawFolder(spark, tmp_path / "raw")
    folder.write(lines_df.select("site", "file_name").distinct(), lines_df)
    assert collect_sorted_rows(
        folder.lines(), *RAW_LINES.columns
    ) == collect_sorted_rows(lines_df, *RAW_LINES.columns)
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_externally_written_files_load_with_original_names(spark, tmp_path):
    paths = [
        ".old/a.jsonl",
        "_depot/x.jsonl",
        "a/.b.jsonl",
        "a/_late.jsonl",
        "lot%41/50%25.jsonl",
    ]
    for path in paths:
        write_file(tmp_path / path, b"{}\n")
    actual = collect_sorted_rows(
        RawFolder(spark, tmp_path).lines(), "site", "file_name"
    )
    assert ["/".join(path_parts) for path_parts in actual] == paths


def test_rerun_overwrites_partial_file_from_interrupted_run(spark, tmp_path):
    write_file(
        tmp_path / "harbour" / "a.jsonl.0.part", b"1\n2\nthe run was killed in this li"
    )
    lines_df = create_df(spark, RAW_LINES, make_raw_lines("1", "2"))
    RawFolder(spark, tmp_path).write(
        lines_df.select("site", "file_name").distinct(), lines_df
    )
    assert {path.name: path.read_text() for path in tmp_path.glob("*/*")} == {
        "a.jsonl": "1\n2\n"
    }


def test_missing_raw_folder_reads_as_empty(spark, tmp_path):
    folder = RawFolder(spark, tmp_path / "none")
    assert folder.files().count() == folder.lines().count() == 0


def test_readers_see_only_committed_versions(spark, tmp_path):
    tables = VersionedTableSet(spark, tmp_path)
    with pytest.raises(NothingCommitted):
        tables.read("numbers")
    first_draft = tables.replacement()
    first_draft.write("numbers", spark.range(3))
    first_draft.commit(label="first")
    snapshot_df = tables.read("numbers")

    stale_draft = tables.replacement()
    second_draft = tables.replacement()
    stale_draft.write("numbers", spark.range(4))
    second_draft.write("numbers", spark.range(5))
    assert tables.read("numbers").count() == 3
    assert tables.unused_folders() == []

    second_draft.commit()
    assert (snapshot_df.count(), tables.read("numbers").count()) == (3, 5)
    assert sorted(tables.unused_folders()) == sorted(
        [first_draft.path, stale_draft.path]
    )
    with pytest.raises(ConcurrentRun):
        stale_draft.commit()


def test_partitioning_by_site_preserves_edge_case_names(spark, tmp_path):
    sites_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_NAMES)), "id INT, site STRING"
    ).select("site", "id")
    draft = VersionedTableSet(spark, tmp_path).replacement()
    draft.write(
        "sites",
        sites_df,
        Layout(["site", "-id"], across_files=True, folder_column="site"),
    )
    assert sorted(draft.commit().read("sites").collect()) == sorted(sites_df.collect())


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout(partition="floor(id / 3)"), Layout.by_bucket("id", buckets=4)],
)
def test_upsert_delete_and_append_in_any_layout(spark, tmp_path, layout):
    tables, expected = VersionedTableSet(spark, tmp_path), {}
    for step in range(7):
        upsert_ids, delete_ids = range(step, step + 4), range(step - 2, step + 1, 2)
        deletes_df = spark.range(delete_ids.start, delete_ids.stop, 2).selectExpr(
            "id", "0 AS step"
        )
        draft = tables.revision()
        draft.upsert(
            "values",
            spark.range(upsert_ids.start, upsert_ids.stop).selectExpr(
                "id", f"{step} AS step"
            ),
            ["id"],
            removed=deletes_df if step % 2 else None,
            layout=layout,
        )
        draft.append("log", spark.range(step, step + 1), layout)
        draft.commit()
        expected = {
            key: value
            for key, value in expected.items()
            if not (step % 2 and key in delete_ids)
        }
        expected |= dict.fromkeys(upsert_ids, step)
        assert collect_sorted_rows(tables.read("values"), "id", "step") == sorted(
            expected.items()
        )
    assert collect_sorted_rows(tables.read("log"), "id") == list(range(7))
    assert tables.latest().number == 7
    compacted = tables.revision()
    compacted.compact("log")
    assert collect_sorted_rows(compacted.read("log"), "id") == list(range(7))
    assert len(compacted.tables["log"].folders) <= 4


def test_temporary_scratch_uses_shared_root_and_removes_only_its_own_files(spark):
    shared_root = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    retained_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.temporary_scratch(spark):
        scratch.materialize(spark.range(3), "fleeting")
        assert list(shared_root.glob("*/fleeting-*"))
    assert not list(shared_root.glob("*/fleeting-*"))
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(VoltledgerError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
