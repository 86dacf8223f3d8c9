"""Tests for ledger reads, commits and publishing."""

import shutil
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from shareledger import Ledger
from shareledger.changes.changeset import REJECTED
from shareledger.jobs import changes, publishing, reports
from shareledger.sources.files import Location
from shareledger.sources.ledger import open_writable_store
from shareledger.sources.folded import UpsertTable
from shareledger.sources.partitioned import BUCKETS_CONF, PartitionedTable
from shareledger.sources.schemas import LEDGER_SCHEMAS, SchemaError
from shareledger.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from shareledger.sources.store import Store
from tests.ledgers import WORKED_EXAMPLE
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    make_df,
    collect_rows,
    collect_sorted,
    settings,
    stopping_at,
    write_ledger,
)
from tests.test_against_sql import STATEMENTS

ID_SCHEMA = StructType().add("id", "long")


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def run_second_commit():
        Store(spark, tmp_path).commit(
            "second", {"log": spark.range(1, 2)}, {"state": spark.range(7, 8)}
        )

    def read_contents():
        return [
            collect_sorted(Store(spark, tmp_path).read(table, ID_SCHEMA))
            for table in ("log", "state")
        ]

    Store(spark, tmp_path).commit(
        "first", {"log": spark.range(1), "state": spark.range(1)}
    )
    with stopping_at(monkeypatch, "second"):
        run_second_commit()
    assert read_contents() == [[(0,)], [(0,)]]
    run_second_commit()
    run_second_commit()
    assert read_contents() == [[(0,), (1,)], [(7,)]]


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.commit("mine", {"log": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit("theirs", {"log": spark.range(5)})
    assert Store(spark, tmp_path).read("log", ID_SCHEMA).count() == 1


def test_copied_store_reads_its_own_files(spark, tmp_path):
    Store(spark, tmp_path / "here").commit("first", {"log": spark.range(3)})
    copied_store = Store(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "over there")
    )
    assert all("over there" in path for path in copied_store.paths("log"))
    assert copied_store.read("log", ID_SCHEMA).count() == 3


def test_upserts_and_deletes_across_runs(spark, tmp_path):
    batches = [
        [(1, "a"), (2, "b"), (3, "c")],
        [(1, "d"), (2, "b", True)],
        [(3, "c", True)],
        [(2, "e")],
    ]
    for batch_id, batch in enumerate(batches):
        table = UpsertTable(
            Store(spark, tmp_path), "values", "key int, value string", ["key"]
        )
        batch_df = make_df(spark, "key int, value string, deleted boolean", batch)
        updated_partitions = table.upsert(batch_df, delete=batch_df.deleted.isNotNull())
        table.store.commit(f"batch-{batch_id}", partitions=updated_partitions)
    assert collect_sorted(table.read()) == [(1, "d"), (2, "e")]
    assert len(table.store.partition_paths("values")) <= 2


def test_partitioned_table_keeps_original_bucket_count(spark, tmp_path):
    for batch_id in range(2):
        with settings(spark, {BUCKETS_CONF: 2 + 5 * batch_id}):
            table = PartitionedTable(
                Store(spark, tmp_path), "values", "id long", ["id"]
            )
        table.store.commit(
            f"batch-{batch_id}", partitions=table.as_partitions(spark.range(50))
        )
    assert (
        table.read().count() == 100 and len(table.store.partition_names("values")) == 2
    )


def test_cleanup_deletes_only_partitions_written_by_current_application(
    spark, tmp_path
):
    def rewrite_table(store_dir):
        table = UpsertTable(
            Store(spark, store_dir), "values", "id long, value long", ["id"]
        )
        updated_partitions = table.upsert(
            spark.range(3).selectExpr("id", "id AS value")
        )
        table.store.commit(
            f"batch-{table.store.version}", partitions=updated_partitions
        )
        return sorted(path.name for path in store_dir.glob("values/*/partition=*"))

    rewrite_table(tmp_path / "here")
    copy_dir = shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert [rewrite_table(copy_dir) for _ in range(3)][-1] == [
        f"partition={n}" for n in (0, 2, 3)
    ]


def test_export_preserves_values_and_types(spark, awkward_dir, tmp_path):
    publishing.ledger_scan(spark, awkward_dir, out_dir=tmp_path)
    for table in LEDGER_SCHEMAS:
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{table}.parquet"),
            f"FROM {table}",
            awkward_dir,
        )


def test_scan_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    ledger_dir = write_ledger(tmp_path)
    pq.write_table(
        pa.table({"place_id": ["1"], "city": ["Lyon"]}), tmp_path / "place.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="place.place_id is string, not bigint; place.country is missing",
    ):
        publishing.ledger_scan(spark, ledger_dir)


def test_scan_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table trade is missing"):
        publishing.ledger_scan(spark, str(tmp_path))


def test_in_place_change_processes_each_request_once(spark, tmp_path):
    template = {"kind": "assign_stock", "authorized": 10}
    requests = [
        template | {"request_id": 1, "company_name": "Dune"},
        template | {"request_id": 2},
    ]
    ledger_dir = write_ledger(tmp_path, **WORKED_EXAMPLE, ledger_request=requests)
    snapshot = Ledger.load(spark, ledger_dir)
    assert changes.assign_stock(spark, ledger_dir, out_dir=ledger_dir).count() == 2
    assert changes.assign_stock(
        spark, ledger_dir, out_dir=ledger_dir, as_of=datetime(2024, 6, 2)
    ).isEmpty()

    assert collect_sorted(Ledger.load(spark, ledger_dir).company, "stock_id") == [
        (11,),
        (12,),
        (13,),
        (14,),
    ]
    assert collect_sorted(snapshot.company, "stock_id") == [
        (11,),
        (12,),
        (13,),
        (None,),
    ]
    rejected = Store(spark, ledger_dir).read(
        REJECTED, StructType.fromDDL("request_id long, reason string")
    )
    assert collect_rows(rejected) == [(2, "not_found")]


def test_job_variant_rejects_output_written_in_other_mode(spark, tmp_path):
    requests = [
        {"request_id": 1, "kind": "reverse_split", "stock_id": 11, "factor": 0.5}
    ]
    ledger_dir = write_ledger(
        tmp_path / "in", **WORKED_EXAMPLE, ledger_request=requests
    )
    out_dir = tmp_path / "out"
    first_result = collect_sorted(
        changes.reverse_split(spark, ledger_dir, out_dir=out_dir)
    )
    assert (
        collect_sorted(changes.reverse_split(spark, ledger_dir, out_dir=out_dir))
        == first_result
        != []
    )
    with pytest.raises(ValueError, match="other mode"):
        changes.reverse_split_as_written(spark, ledger_dir, out_dir=out_dir)


def test_new_requests_are_never_silently_skipped(spark, tmp_path):
    ledger_dir = write_ledger(tmp_path / "in", **WORKED_EXAMPLE)
    requests_dir = str(tmp_path / "asked")

    def register(request_id, **options):
        rows = [(request_id, "register_holder", "Di")]
        requests = make_df(
            spark, "request_id int, kind string, first_name string", rows
        )
        requests.write.parquet(requests_dir, mode="append")
        options |= {"out_dir": ledger_dir, "requests_dir": requests_dir}
        outcomes = changes.register_direct_holders(spark, ledger_dir, **options)
        return collect_sorted(outcomes, "request_id", "shareholder_id")

    assert register(1) == [(1, 8)]
    with pytest.raises(ValueError, match="later as_of"):
        register(2)
    assert register(2, as_of=datetime(2024, 6, 2)) == [(2, 9)]


def test_published_ledger_rejects_different_input_and_needs_no_request_queue(
    spark, awkward_dir, tmp_path
):
    ledger_dir = write_ledger(tmp_path / "in", **WORKED_EXAMPLE)
    copy_dir = str(tmp_path / "copy")
    for _ in range(2):
        Ledger.load(spark, ledger_dir).save(copy_dir)
    assert Ledger.load(spark, copy_dir).ledger_request.isEmpty()
    Store(spark, ledger_dir).commit(
        "more", {"trade": make_df(spark, "trade", [(8, 11, "2021-01-01", 1)])}
    )
    for job in (publishing.ledger_scan, changes.ledger_roundtrip):
        for input_dir in (ledger_dir, awkward_dir):
            with pytest.raises(ValueError, match="other input"):
                job(spark, input_dir, out_dir=copy_dir)


def test_output_dir_of_another_ledger_is_rejected(spark, awkward_dir, tmp_path):
    open_writable_store(spark, awkward_dir, tmp_path / "out")
    with pytest.raises(ValueError, match="already holds"):
        open_writable_store(spark, write_ledger(tmp_path / "other"), tmp_path / "out")


def test_report_batch_rerun_publishes_only_missing_reports(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = Location.publish_table

    def publish_or_crash(target, df):
        if not str(target).endswith("block_trades"):
            raise SimulatedCrash
        original_publish(target, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "publish_table", publish_or_crash)
        publishing.report_batch_run(spark, awkward_dir, out_dir=tmp_path)
    files_before = sorted((tmp_path / "block_trades").iterdir())
    counts = dict(
        collect_rows(publishing.report_batch_run(spark, awkward_dir, out_dir=tmp_path))
    )

    assert sorted((tmp_path / "block_trades").iterdir()) == files_before
    assert len(counts) == 12
    for name, count in counts.items():
        published = spark.read.parquet(str(tmp_path / name))
        assert published.count() == count
        assert_matches_sql(published, STATEMENTS[getattr(reports, name)], awkward_dir)


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_files = materialize(outer_df).inputFiles()
    assert not any(Location(spark, path).exists() for path in temp_files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
