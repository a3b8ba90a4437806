import pytest
from pyspark.sql import functions as F

from tallydesk.session import SHARED_MOUNTS_SETTING, resolve_output_dir, get_shared_dir
from tallydesk.sinks import documents, tables
from tallydesk.sinks.documents import (
    CSV,
    JSON,
    TEXT,
    document_name,
    read_documents,
    write_documents,
)
from tallydesk.sinks.files import Folder, open_folder
from tallydesk.sinks.tables import StoredTable, get_latest_snapshot_path, save_table
from tallydesk.sources.tables import read_table
from tests.building import at, read_document_text, read_document_index, values


def write_numbers(spark, folder, n_rows):
    numbers_df = (
        spark.range(1, n_rows + 1)
        .repartition(3)
        .withColumn("text", F.col("id").cast("string"))
    )
    write_documents(
        numbers_df,
        str(folder),
        TEXT,
        name=F.lit("numbers"),
        position="id",
        columns=["text"],
    )


@pytest.fixture(params=["mounted", "hadoop"])
def file_system(request, monkeypatch):
    if request.param == "hadoop":
        monkeypatch.setattr(documents, "open_folder", Folder)
        monkeypatch.setattr(tables, "open_folder", Folder)


@pytest.mark.parametrize(("n_rows", "n_parts"), [(3, 1), (450, 3)])
def test_single_and_multipart_documents_are_read_via_index(
    strained, out, file_system, n_rows, n_parts
):
    write_numbers(strained, out, n_rows)
    index = read_document_index(out / "numbers")
    assert (index["n_rows"], len(index["parts"])) == (n_rows, n_parts)
    assert read_document_text(out / "numbers").split() == [
        str(n) for n in range(1, n_rows + 1)
    ]
    assert (
        documents.read_index(documents.open_folder(strained, str(out)), "numbers")
        == index
    )


def test_document_overwrite_is_atomic(strained, out, file_system, monkeypatch):
    write_numbers(strained, out, 450)
    (out / "other.txt").write_text("mine")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(documents, "write_indexes", lambda *_: 1 / 0)
        write_numbers(strained, out, 3)
    assert read_document_text(out / "numbers").split() == [
        str(n) for n in range(1, 451)
    ]
    write_numbers(strained, out, 3)
    assert (read_document_text(out / "numbers"), (out / "other.txt").read_text()) == (
        "1\n2\n3\n",
        "mine",
    )


def test_document_names_from_data_cannot_escape_output_dir(spark, out, file_system):
    areas = ["../up", "a/b", "a%2Fb", "*", "x:y", "Åre {1}"]
    df = spark.createDataFrame([(area,) for area in areas], "area string")
    write_documents(
        df,
        str(out),
        TEXT,
        name=document_name("doc", F.col("area")),
        position=F.lit(1),
        columns=["area"],
    )
    names = [
        index.name.removesuffix(".index.json") for index in out.glob("doc*.index.json")
    ]
    assert sorted(read_document_text(out / name).strip() for name in names) == sorted(
        areas
    )
    assert [path.name for path in out.parent.iterdir()] == ["out"]


@pytest.mark.parametrize(
    "file_format", [CSV.compressed(), JSON.compressed()], ids=["csv", "json"]
)
def test_documents_round_trip_losslessly(spark, out, file_format):
    texts = [' Bo "Bud" Lee ', "a,b;c\\", '"', "two\r\nlines", "#1", "Núñez", None]
    df = spark.createDataFrame(
        [(text, n, n / 3, at(n / 7)) for n, text in enumerate(texts, 1)],
        "text string, n long, x double, t timestamp_ntz",
    )
    name = document_name("doc", F.col("text"))
    write_documents(
        df, str(out), file_format, name=name, position="n", columns=df.columns
    )
    actual_df = read_documents(spark, str(out), file_format, df.schema)
    assert values(actual_df) == values(df.withColumn("document", name))


@pytest.fixture
def scores(spark, out):
    table = StoredTable(spark, str(out), "name string, score int", ["name"])
    return table, lambda batch_id, *rows: table.upsert(
        spark.createDataFrame(rows, "name string, score int"), batch_id
    )


def test_upsert_replaces_rows_with_matching_keys(scores, file_system):
    table, upsert = scores
    upsert(0, ("a", 1), ("a", 2), ("b", 3), (None, 4))
    upsert(1, ("a", 5), (None, 6))
    assert values(table.read()) == [("a", 5), ("b", 3), (None, 6)]
    assert values(table.read(before=1), "score") == [1, 2, 3, 4]
    assert table.read(before=0).isEmpty()


def test_replayed_and_uncommitted_batches_are_ignored(scores, out):
    table, upsert = scores
    upsert(0, ("a", 1))
    upsert(0, ("a", 2))
    upsert(1, ("a", 3))
    next(out.glob("000000001-*/_SUCCESS")).unlink()
    assert (values(table.read()), table.next_batch()) == ([("a", 1)], 1)
    upsert(1, ("a", 4))
    assert values(table.read()) == [("a", 4)]


def test_changes_are_periodically_compacted_into_snapshot(scores, out, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    table, upsert = scores
    for batch_id, name in enumerate("abac"):
        upsert(batch_id, (name, batch_id))
    assert len(list(out.glob("*-snapshot-*"))) == 1
    assert values(table.read()) == [("a", 2), ("b", 1), ("c", 3)]
    assert values(table.read(before=2)) == [("a", 0), ("b", 1)]


def test_save_table_writes_new_snapshot_and_retains_previous(spark, out):
    save_table(spark.range(2), str(out))
    first_snapshot_path = get_latest_snapshot_path(spark, str(out))
    assert values(save_table(spark.range(3), str(out))) == [0, 1, 2]
    assert spark.read.parquet(first_snapshot_path).count() == 2


def test_default_output_dir_is_unique_per_run_and_outside_checkpoint_dir(spark):
    folders = {resolve_output_dir(spark, None, "job") for _ in range(2)}
    assert len(folders) == 2
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        folder.startswith(spark.conf.get("spark.sql.warehouse.dir"))
        for folder in folders
    )


def test_cluster_writes_require_mount_to_be_declared_shared(
    spark, landing, out, monkeypatch
):
    session = spark.newSession()
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    read_table(session, landing.path, "city_lookup")
    open_folder(session, f"{get_shared_dir(session)}/inside")
    with pytest.raises(ValueError, match=SHARED_MOUNTS_SETTING):
        open_folder(session, str(out))
    session.conf.set(SHARED_MOUNTS_SETTING, f"/elsewhere,{out.parent}")
    open_folder(session, str(out))
