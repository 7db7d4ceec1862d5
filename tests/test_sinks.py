"""Tests for table replacement, appends and upserts, including failed and retried writes."""

import shutil
from datetime import date

import pytest

from lootline.maintenance.files import list_data_files
from lootline.sinks import idempotent
from lootline.sinks.idempotent import DeduplicatedTable, UpsertTable
from lootline.sinks.run_log import Run, RunCheckpointLog
from lootline.sinks.warehouse import RETAINED_VERSIONS, Warehouse
from lootline.sources.literals import create_literal_df
from tests.building import DAY, timestamp_at
from tests.comparing import collect_sorted_rows
from tests.failures import to_local_path

TOTALS_SCHEMA = "name string, total bigint"
TIMESTAMPED_SCHEMA = "id bigint, ts timestamp"


def test_staged_version_is_visible_only_after_publish(spark, warehouse, open_warehouse):
    warehouse.replace("numbers", spark.range(2), source="first")
    staged = warehouse.stage("numbers", spark.range(5), source="second")
    assert (
        warehouse.table("numbers").count()
        == open_warehouse().table("numbers").count()
        == 2
    )
    assert warehouse.current("numbers").notes == {"source": "first"}

    warehouse.publish(staged)
    assert (
        warehouse.table("numbers").count()
        == open_warehouse().table("numbers").count()
        == 5
    )


def test_read_refreshes_stale_catalog(spark, warehouse, open_warehouse):
    warehouse.replace("numbers", spark.range(2))
    open_warehouse().replace("numbers", spark.range(5))
    assert (
        Warehouse(spark, warehouse.root, warehouse.database.name)
        .table("numbers")
        .count()
        == 5
    )
    open_warehouse().replace("numbers", spark.range(7))
    assert warehouse.table("numbers").count() == 7


def test_read_does_not_reregister_up_to_date_table(spark, warehouse, monkeypatch):
    warehouse.replace(
        "numbers", spark.range(4).selectExpr("id", "id % 2 AS odd"), ["odd"]
    )
    reader = Warehouse(spark, warehouse.root, warehouse.database.name)
    monkeypatch.setattr(
        reader.database,
        "register",
        lambda _: pytest.fail("the table was registered again"),
    )
    assert reader.table("numbers").count() == 4


def test_partitioned_table_switches_version_without_being_dropped(
    spark, warehouse, open_warehouse, monkeypatch
):
    def make_totals_df(*rows):
        return create_literal_df(spark, rows, TOTALS_SCHEMA).select("total", "name")

    warehouse.replace("totals", make_totals_df(("a", 1), ("b", 1), (None, 1)), ["name"])
    monkeypatch.setattr(
        warehouse.database,
        "register",
        lambda _: pytest.fail("the table was registered again"),
    )
    replaced_df = warehouse.replace(
        "totals", make_totals_df(("b", 2), ("c", 2), (None, 2)), ["name"]
    )
    assert collect_sorted_rows(replaced_df) == [(2, None), (2, "b"), (2, "c")]
    warehouse.commit(
        warehouse.stage("totals", make_totals_df(("b", 3), ("d", 3)), ["name"]),
        parts=["b", "c", "d"],
    )
    for reader in (warehouse, open_warehouse()):
        assert collect_sorted_rows(reader.table("totals")) == [
            (2, None),
            (3, "b"),
            (3, "d"),
        ]


@pytest.mark.parametrize("partition_by", [[], ["odd"]])
def test_adding_column_does_not_drop_table(spark, warehouse, monkeypatch, partition_by):
    original_df = warehouse.replace(
        "numbers", spark.range(2).selectExpr("id", "id % 2 AS odd"), partition_by
    )
    monkeypatch.setattr(
        warehouse.database,
        "register",
        lambda _: pytest.fail("the table was registered again"),
    )
    evolved_df = warehouse.replace(
        "numbers", original_df.selectExpr("*", "id + 5 AS `X-More`"), partition_by
    )
    assert collect_sorted_rows(evolved_df.select("id", "odd", "X-More")) == [
        (0, 0, 5),
        (1, 1, 6),
    ]


def test_version_cleanup_preserves_inherited_partitions(spark, warehouse):
    for number in range(RETAINED_VERSIONS + 3):
        batch_df = spark.range(1, numPartitions=1).selectExpr(
            f"{number} AS number", f"{min(number, 1)} AS part"
        )
        table_df = warehouse.commit(
            warehouse.stage("numbers", batch_df, ["part"]), parts=[str(min(number, 1))]
        )
    assert collect_sorted_rows(table_df) == [(0, 0), (RETAINED_VERSIONS + 2, 1)]


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    managed_table_name = warehouse.database.qualified("numbers")
    spark.sql(
        f"ALTER DATABASE {warehouse.database.name} SET LOCATION '{warehouse.root}_managed'"
    )
    spark.range(3).write.saveAsTable(managed_table_name)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace("numbers", spark.range(5))
    assert spark.table(managed_table_name).count() == 3


def test_view_and_table_cannot_share_name(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.define_view("shown", "TABLE {numbers}")
    with pytest.raises(ValueError, match="belongs to another job"):
        warehouse.replace("shown", spark.range(1))
    with pytest.raises(ValueError, match="belongs to another job"):
        warehouse.define_view("numbers", "SELECT 1 AS id")


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id"),
        )
    assert collect_sorted_rows(warehouse.table("numbers")) == [(0,), (1,)]
    assert warehouse.replace("numbers", spark.range(1).toDF("renamed")).columns == [
        "renamed"
    ]


def test_cleanup_removes_only_versions_from_current_run(
    spark, warehouse, open_warehouse, tmp_path
):
    open_warehouse().replace("numbers", spark.range(1, numPartitions=1))
    for _ in range(RETAINED_VERSIONS + 1):
        warehouse.replace("numbers", spark.range(1, numPartitions=1))
    versions = sorted(
        int(path.name[1:]) for path in (tmp_path / "warehouse" / "numbers").iterdir()
    )
    assert versions == [1, *range(3, RETAINED_VERSIONS + 3)]


def test_tables_are_external_and_can_be_registered_again(
    spark, warehouse, open_warehouse
):
    warehouse.replace(
        "numbers", spark.range(4).selectExpr("id", "id % 2 AS odd"), ["odd"]
    )
    warehouse.define_view("odd_numbers", "SELECT id FROM {numbers} WHERE odd = 1")
    assert (
        spark.catalog.getTable(warehouse.database.qualified("numbers")).tableType
        == "EXTERNAL"
    )
    spark.sql(f"DROP TABLE {warehouse.database.qualified('numbers')}")

    reopened = open_warehouse()
    reopened.open_all()
    assert collect_sorted_rows(
        spark.table(reopened.database.qualified("odd_numbers"))
    ) == [(1,), (3,)]
    with pytest.raises(LookupError, match="letters"):
        reopened.table("letters")


def test_nested_view_reflects_replaced_base_table(spark, warehouse, open_warehouse):
    warehouse.replace("numbers", spark.range(2))
    warehouse.define_view("inner_view", "TABLE {numbers}")
    warehouse.define_view("outer_view", "TABLE {inner_view}")
    assert warehouse.table("outer_view").count() == 2
    open_warehouse().replace("numbers", spark.range(3))
    assert (
        warehouse.table("outer_view").count()
        == open_warehouse().table("outer_view").count()
        == 3
    )


def test_external_file_registration_is_persistent_and_read_only(
    spark, open_warehouse, tmp_path
):
    schema = spark.range(0).schema
    for num_rows in (1, 2):
        spark.range(num_rows).write.parquet(str(tmp_path / f"outside_{num_rows}"))
        open_warehouse().adopt("numbers", str(tmp_path / f"outside_{num_rows}"), schema)
        assert open_warehouse().table("numbers").count() == num_rows
    with pytest.raises(ValueError, match="belongs to another job"):
        open_warehouse().ensure("numbers", schema)

    open_warehouse().replace("numbers", spark.range(5))
    open_warehouse().adopt("numbers", str(tmp_path / "outside_2"), schema)
    assert open_warehouse().table("numbers").count() == 5


def test_deduplicated_table_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("seen", spark.range(1))
    with pytest.raises(ValueError, match="belongs to another job"):
        DeduplicatedTable(warehouse, "seen", TOTALS_SCHEMA, ["name"])


def test_warehouse_root_allows_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ann's tables"), "quoted_root")
    for num_rows in (1, 2):
        assert warehouse.replace("numbers", spark.range(num_rows)).count() == num_rows


def test_append_does_not_commit_orphaned_task_files(spark, warehouse):
    warehouse.replace("numbers", spark.range(0, 3, numPartitions=1))
    version_dir = to_local_path(warehouse.current("numbers").folder)
    orphaned_task_dir = (
        version_dir / "_temporary" / "0" / "task_202503030000000000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        next(version_dir.glob("*.parquet")),
        orphaned_task_dir / "part-abandoned.parquet",
    )

    warehouse.append("numbers", spark.range(3, 4))
    assert collect_sorted_rows(warehouse.table("numbers")) == [(0,), (1,), (2,), (3,)]


def test_deduplicated_table_inserts_each_key_once(spark, open_warehouse):
    for batch in ([("a", 1), (None, 2)], [], [("a", 9), (None, 9), ("", 3)]):
        table = DeduplicatedTable(open_warehouse(), "seen", TOTALS_SCHEMA, ["name"])
        table.add(create_literal_df(spark, batch, TOTALS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("", 3), ("a", 1)]


def test_date_partitioned_table_drops_late_arriving_duplicates(spark, warehouse):
    table = DeduplicatedTable(
        warehouse, "seen", TIMESTAMPED_SCHEMA, ["id"], dated_by="ts"
    )
    for days in ([0, 1, 9], [], [9], [0, 5, 9, 10]):
        table.add(
            create_literal_df(
                spark,
                [(day, timestamp_at(day * DAY)) for day in days],
                TIMESTAMPED_SCHEMA,
            )
        )
    assert collect_sorted_rows(table.read().select("id")) == [
        (0,),
        (1,),
        (5,),
        (9,),
        (10,),
    ]
    assert collect_sorted_rows(table.read(since=date(2025, 3, 12)).select("id")) == [
        (9,),
        (10,),
    ]


@pytest.mark.parametrize(("is_streamed", "num_files"), [(False, 2), (True, 8)])
def test_small_files_are_compacted_unless_table_is_streamed(
    spark, warehouse, monkeypatch, is_streamed, num_files
):
    monkeypatch.setattr(idempotent, "APPENDS_PER_TIDYING", 3)
    monkeypatch.setattr("lootline.sinks.warehouse.SPARE_FILES", 2)
    table = DeduplicatedTable(
        warehouse, "seen", TIMESTAMPED_SCHEMA, ["id"], "ts", is_streamed
    )
    for batch in range(4):
        table.add(
            create_literal_df(
                spark,
                [(2 * batch + day, timestamp_at(day * DAY)) for day in (0, 1)],
                TIMESTAMPED_SCHEMA,
            )
        )
    assert list_data_files(warehouse.table("seen")).count() == num_files
    assert collect_sorted_rows(table.read().select("id")) == [
        (number,) for number in range(8)
    ]


def test_upsert_inserts_updates_and_deletes_idempotently(spark, warehouse):
    def make_totals_df(*rows):
        return create_literal_df(spark, rows, TOTALS_SCHEMA)

    table = UpsertTable(warehouse, "totals", TOTALS_SCHEMA, ["name"])
    table.seed(make_totals_df(("a", 1), ("b", 1), (None, 1)))
    table.seed(make_totals_df(("ignored", 1)))
    for _ in range(2):
        table.upsert(
            make_totals_df((None, None), ("c", 2)), 0, removed=make_totals_df(("b", 1))
        )
    assert collect_sorted_rows(warehouse.table("totals")) == [
        (None, None),
        ("a", 1),
        ("c", 2),
    ]
    assert collect_sorted_rows(table.read(before=0)) == [(None, 1), ("a", 1), ("b", 1)]


def test_old_revisions_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(idempotent, "APPENDS_PER_TIDYING", 3)
    table = UpsertTable(warehouse, "totals", TOTALS_SCHEMA, ["name"])
    for revision in range(4):
        table.upsert(
            create_literal_df(spark, [("a", revision)], TOTALS_SCHEMA), revision
        )
    assert warehouse.table("totals_changes").count() == 2
    assert collect_sorted_rows(table.read(before=3)) == [("a", 2)]
    assert collect_sorted_rows(warehouse.table("totals")) == [("a", 3)]


def test_compaction_skips_unchanged_date_partitions_across_restarts(
    spark, open_warehouse, monkeypatch
):
    monkeypatch.setattr(idempotent, "APPENDS_PER_TIDYING", 2)
    files_by_revision = []
    for revision, day in enumerate([0, 0, 1, 1, 1]):
        table = UpsertTable(
            open_warehouse(), "seen", TIMESTAMPED_SCHEMA, ["id"], dated_by="ts"
        )
        table.upsert(
            create_literal_df(
                spark, [(day, timestamp_at(day * DAY + revision))], TIMESTAMPED_SCHEMA
            ),
            revision,
        )
        paths = open_warehouse().table("seen_changes").inputFiles()
        files_by_revision.append(
            [
                {path for path in paths if date_str in path}
                for date_str in ("2025-03-03", "2025-03-04")
            ]
        )
    assert (
        files_by_revision[2][0] == files_by_revision[4][0]
        and len(files_by_revision[4][0]) == 1
    )
    assert files_by_revision[2][1].isdisjoint(files_by_revision[4][1])
    assert [row.ts.second for row in table.read(before=5).orderBy("id").collect()] == [
        1,
        4,
    ]


def test_key_lookup_pushes_down_slot_filter(spark, warehouse, capsys):
    table = UpsertTable(warehouse, "totals", TOTALS_SCHEMA, ["name"])
    table.seed(spark.range(1_000).selectExpr("string(id) AS name", "id AS total"))
    matched_df = table.read(
        before=0, among=create_literal_df(spark, [("7",), ("8",)], "name string")
    )
    matched_df.explain("formatted")
    assert "In(slot, [" in capsys.readouterr().out
    assert collect_sorted_rows(matched_df) == [("7", 7), ("8", 8)]


def test_run_reuses_offset_range_until_finished(warehouse):
    log = RunCheckpointLog(warehouse, "job")
    assert log.begin({0: 5}) == Run(1, {}, {0: 5}, is_retry=False)
    assert log.saved_offsets() == {}
    retry = log.begin({0: 9})
    assert retry == Run(1, {}, {0: 5}, is_retry=True)

    log.finish(retry)
    assert log.begin({0: 4}) is None
    assert log.begin({1: 2}) == Run(2, {0: 5}, {0: 5, 1: 2}, is_retry=False)
