import gzip
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starfit.plans import ingest, snapshots
from starfit.sources import keyed, schemas, scratch
from starfit.sources.keyed import KeyedTable
from starfit.sources.outputs import VersionedOutput
from starfit.sources.tables import SNAPSHOTS, Inputs, create_small_table
from starfit.sources.text import read_lines, read_numbered_lines
from tests import odd_tables
from tests.odd_tables import CATALOG_LINES, RATING_LINES
from tests.support import assert_rows, make_ratings_table, collect_sorted_rows, settings


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)


def session_without_checkpoint_folder(master: str, configured_dir: str | None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(
            session_without_checkpoint_folder("yarn", "hdfs:///shared")
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session_without_checkpoint_folder("yarn", None))
    assert Path(
        scratch.get_checkpoint_dir(session_without_checkpoint_folder("local[2]", None))
    ).is_dir()


def test_rerun_replaces_output_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    output = VersionedOutput(spark, str(tmp_path))
    assert output.latest() is None
    first = output.publish({"numbers": spark.range(3)}, note="first")
    output.publish(
        {"numbers": spark.range(2), "nothing": spark.range(0)}, note="second"
    )

    latest = VersionedOutput(spark, str(tmp_path)).current()
    assert_rows(latest.table("numbers"), [(0,), (1,)])
    assert (
        latest.facts,
        latest.n_rows("numbers"),
        latest.table("nothing").count(),
    ) == ({"note": "second"}, 2, 0)
    assert first.table("numbers").count() == 3
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_split_scratch_copies_are_listed_as_superseded(spark, odd_dir, folder):
    ratings_df = Inputs(spark, odd_dir).train
    first, second = (snapshots.split_and_store(ratings_df, folder) for _ in range(2))
    replaced_path, *scratch_paths = second.output.superseded()
    assert replaced_path == f"{folder}/{first.name}"
    assert len(set(scratch_paths)) == 2
    for scratch_path in scratch_paths:
        assert (
            Path(scratch_path).parent.name
            == Path(scratch.get_checkpoint_dir(spark)).name
        )
        assert spark.read.parquet(scratch_path).count() == ratings_df.distinct().count()


def test_failed_publish_leaves_current_version_unchanged(spark, folder):
    output = VersionedOutput(spark, folder)
    output.publish({"good": spark.range(1)})
    with pytest.raises(PySparkException):
        output.publish(
            {
                "good": spark.range(5),
                "bad": spark.range(5).selectExpr("1 / (id - 3) AS broken"),
            }
        )
    assert_rows(output.current().table("good"), [(0,)])
    assert output.publish({"good": spark.range(2)}).name == output.current().name


def test_stage_is_rebuilt_only_when_dependencies_change(spark, folder):
    output = VersionedOutput(spark, folder)
    build_calls = []
    version_names = [
        output.reuse_or_build(build_calls.append, source=source).name
        for source in ((1, 2), (1, 2), (1, 3))
    ]
    assert len(build_calls) == 2
    assert version_names[0] == version_names[1] != version_names[2]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "REWRITE_SHARE", 1)
    table = KeyedTable(spark, folder, ["key"])
    expected = {}
    has_changes = []
    for updates in ({1: 1, 2: 2, 3: 3}, {2: 20, 4: 40}, {2: None}, {1: 100}, {}):
        table.upsert(create_small_table(spark, updates.items(), "key int, value int"))
        expected.update(updates)
        assert_rows(table.read(), expected.items())
        has_changes.append("changes" in table.output.current().entries)
    assert has_changes == [False, True, True, False, True]
    in_use = {Path(path).parent.parent.name for path in table.read().inputFiles()}
    superseded = {Path(path).name for path in table.output.superseded()}
    assert superseded == {path.name for path in Path(folder).iterdir()} - in_use


def test_small_upserts_do_not_rewrite_large_base_table(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 8)
    table = KeyedTable(spark, folder, ["id"])
    table.replace(spark.range(1000).selectExpr("id", "-1L AS value"))
    base_paths = table.output.current().paths("base")
    for number in range(20):
        table.upsert(
            create_small_table(spark, [(number % 3, number)], "id bigint, value bigint")
        )
    assert table.output.current().paths("base") == base_paths
    assert len(table.output.current().paths("changes")) <= 8
    assert_rows(
        table.read(),
        [(0, 18), (1, 19), (2, 17), *[(number, -1) for number in range(3, 1000)]],
    )


def test_line_with_bom_is_quarantined_unchanged_at_any_position(
    spark, tmp_path, folder
):
    valid_line = "1::10::5::100"
    bom_line = "\ufeff2::10::5::100"
    files = {
        "a b.txt": [bom_line, *[valid_line] * 60],
        "b.txt.gz": [bom_line, bom_line],
        "c.txt": [valid_line, bom_line],
        "d.txt": [],
    }
    (export_dir,) = {
        write_lines(tmp_path / "export" / name, lines) for name, lines in files.items()
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        version = ingest.ingest_ratings(read_lines(spark, export_dir), folder)
        assert_rows(
            read_numbered_lines(spark, export_dir),
            enumerate(sum(files.values(), []), 1),
        )
    assert_rows(version.table("ratings"), [(1, 10, 5.0, 100)] * 61)
    assert_rows(version.table("quarantine"), [(bom_line, "user_id")] * 4)


def test_boms_are_detected_on_executors_and_lines_are_scanned_once(
    spark, tmp_path, plan_log
):
    bom = "\ufeff"
    files = [[bom], ["", bom], [bom * 2 + "a"], ["b", bom * 2], ["\ufec1"], ["c"]] * 5
    (export_dir,) = {
        write_lines(tmp_path / "export" / f"part-{n:02}.txt", lines)
        for n, lines in enumerate(files)
    }
    lines_df = read_lines(spark, export_dir)
    plan_log.plans()
    assert_rows(lines_df, zip(sum(files, [])))
    (plan,) = plan_log.plans()
    assert "part-" not in plan and plan.count(") Scan text") == 1


def test_every_export_line_is_loaded_or_quarantined_unchanged(spark, tmp_path, folder):
    write_lines(tmp_path / "export" / "a.txt", RATING_LINES[::2])
    export_dir = write_lines(tmp_path / "export" / "b.txt.gz", RATING_LINES[1::2])
    for _ in range(2):
        ingest.ingest_ratings(read_lines(spark, export_dir), folder)

    version = VersionedOutput(spark, folder).current()
    edge_case_rows = [
        (2, 20, 3.5, 7),
        (3, 999, 0.5, None),
        (3, 10, 4.25, None),
        (10**18 - 1, 30, 5.0, 10**18 - 1),
    ]
    assert_rows(version.table("ratings"), [(1, 10, 5.0, 100)] * 2 + edge_case_rows)
    assert_rows(
        version.table("quarantine").where("reason IS NOT NULL").select("line"),
        zip(RATING_LINES[6:]),
    )
    assert version.facts["n_repeated_pairs"] == 1


def test_catalog_preserves_raw_text_and_keeps_first_line_per_item(
    spark, tmp_path, folder
):
    lines_df = read_numbered_lines(
        spark, write_lines(tmp_path / "export" / "items.txt", CATALOG_LINES)
    )
    version = ingest.ingest_catalog(lines_df, folder)
    assert_rows(
        version.table("catalog"),
        [
            (10, "Alpha (1999)", "Drama", 2),
            (20, '"Beta" Returns: II (2001)', " Action ", 1),
            (30, "A", "B (1999)::Horror", 1),
            (40, "No Genre (2000)", "", 1),
            (50, "", "", 1),
            (60, ":Colon", "", 1),
            (70, "", "", 1),
        ],
    )
    rejected = [
        (1, "item_id"),
        (10, "blank"),
        (11, "item_id"),
        (12, "item_id"),
        (13, "item_id"),
    ]
    assert_rows(version.table("quarantine").select("line_no", "reason"), rejected)


def test_lines_are_numbered_consecutively_across_files_and_blocks(spark, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(300)]
    write_lines(tmp_path / "export" / "a.txt", lines[:50])
    export_dir = write_lines(tmp_path / "export" / "b.txt", lines[50:])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert_rows(read_numbered_lines(spark, export_dir), enumerate(lines, 1))


def test_each_split_partition_can_be_read_independently(spark, odd_dir, folder):
    inputs = Inputs(spark, odd_dir)
    (path,) = snapshots.store_snapshots(inputs, folder).paths("snapshots")
    assert_rows(
        spark.read.parquet(f"{path}/split=test"), collect_sorted_rows(inputs.test)
    )
    assert_rows(
        snapshots.open_snapshots(spark, folder).dev, collect_sorted_rows(inputs.dev)
    )


def test_rejects_snapshot_with_missing_or_mistyped_column(spark, tmp_path, folder):
    data_dir = odd_tables.write(tmp_path / "input")
    invalid_df = spark.range(1).selectExpr(
        "id AS user_id", "1 AS item_id", "3D AS rating", "id AS ts", "'' AS title"
    )
    odd_tables.write_table(
        tmp_path / "input" / "test_ratings.parquet",
        invalid_df.collect(),
        invalid_df.schema,
    )
    with pytest.raises(
        schemas.SchemaMismatch,
        match="item_id is int, not bigint; column genres is missing",
    ):
        snapshots.store_snapshots(Inputs(spark, data_dir), folder)
    assert VersionedOutput(spark, folder).latest() is None


@pytest.mark.parametrize(
    "change, problem",
    [
        (
            "* EXCEPT (rating, title)",
            "column rating is missing; column title is missing",
        ),
        ("* EXCEPT (genres)", "column genres is missing"),
        ("* EXCEPT (ts), int(ts) AS ts", "column ts is int, not bigint"),
        ("* EXCEPT (extra), 'text' AS extra", None),
    ],
)
def test_validates_schema_of_every_snapshot_file(
    spark, tmp_path, folder, change, problem
):
    valid_df = make_ratings_table(spark, [(1, 1, 3)]).selectExpr("*", "1 AS extra")
    modified_df = spark.sql(f"SELECT {change} FROM {{sound}}", sound=valid_df)
    for split, number in product(SNAPSHOTS, range(5)):
        df = modified_df if (split, number) == ("test", 3) else valid_df
        path = (
            tmp_path / "input" / f"{split}_ratings.parquet" / f"part {number}.parquet"
        )
        odd_tables.write_table(path, df.collect(), df.schema)
    inputs = Inputs(spark, str(tmp_path / "input"))
    if problem is None:
        assert snapshots.store_snapshots(inputs, folder).n_rows("snapshots") == 15
        return
    with pytest.raises(
        schemas.SchemaMismatch, match=f"test_ratings.parquet/part 3.parquet: {problem}"
    ):
        snapshots.store_snapshots(inputs, folder)
    assert VersionedOutput(spark, folder).latest() is None


def test_snapshots_are_written_without_sorting(spark, odd_dir, folder, plan_log):
    inputs = Inputs(spark, odd_dir)
    version = snapshots.store_snapshots(inputs, folder)
    write_plans = [plan for plan in plan_log.plans() if "WriteFiles" in plan]
    assert write_plans and not [plan for plan in write_plans if ") Sort" in plan]
    assert_rows(version.table("snapshots"), inputs.snapshots.collect())
    assert version.n_rows("snapshots") == inputs.snapshots.count()
    assert_rows(
        spark.read.parquet(f"{version.paths('snapshots')[0]}/split=test"),
        inputs.test.collect(),
    )
