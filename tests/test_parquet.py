"""Tests for Parquet glob reads, writes, archive extraction and the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from starsift.plans import scans
from starsift.plans.cleaning import clean_reviews_export
from starsift.plans.compaction import review_files_compaction
from starsift.plans.summary import (
    all_sources_summary,
    product_summary_from_files,
    run_summary,
)
from starsift.sources.archive import unpack_files
from starsift.sources.parquet import (
    CorruptFileError,
    read_parquet,
    source_path,
    write_parquet,
)
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize, get_shared_dir
from tests.compare import assert_same_rows
from tests.tables import (
    LONG,
    SHARD_COLUMNS,
    TEXT,
    read_archived_shards,
    timestamp_at,
    make_corrupt_shards,
    make_dataframe,
    make_review,
    shard,
    write_files,
    write_tables,
)


@pytest.fixture
def drifting(tmp_path):
    files = {
        "b/1.parquet": shard(
            [{"b": "x", "a": 2, "c": 3}], {"c": LONG, "b": TEXT, "a": LONG}
        ),
        "a/2.parquet": shard([{"a": 1, "b": "w"}], {"a": LONG, "b": TEXT}),
        "c/3.parquet": shard([{"a": 3}], {"a": LONG}),
        "c/deeper/4.parquet": b"outside the pattern",
        "5.parquet": b"outside the pattern",
    }
    return f"{write_files(tmp_path, files)}/*/*.parquet"


def test_schema_is_inferred_from_first_file_in_path_order(spark, drifting):
    assert_same_rows(read_parquet(spark, drifting), [(1, "w"), (2, "x"), (3, None)])


def test_read_supports_merged_or_explicit_schema(spark, drifting):
    merged_df = read_parquet(spark, drifting, merge_schema=True)
    assert_same_rows(merged_df, [(1, "w", None), (2, "x", 3), (3, None, None)])
    assert_same_rows(
        read_parquet(spark, drifting, schema="c bigint"), [(None,), (3,), (None,)]
    )


@pytest.mark.parametrize("pattern", ["*.parquet", ""])
def test_job_fails_before_writing_when_no_files_match(spark, tmp_path, pattern):
    with pytest.raises((AnalysisException, FileNotFoundError)):
        run_summary(spark, f"{tmp_path}/{pattern}", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("damage", make_corrupt_shards())
def test_job_fails_on_corrupt_file(spark, tmp_path, damage):
    root = write_files(
        tmp_path,
        {
            "1.parquet": shard([make_review()]),
            "2.parquet": make_corrupt_shards()[damage],
        },
    )
    with pytest.raises(
        (CorruptFileError, Py4JJavaError, PySparkException), match="empty|2.parquet"
    ):
        run_summary(spark, f"{root}/*.parquet", f"{root}/out")
    assert not (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("pattern", "numbers"),
    [
        ("*/*", [1, 2, 3, 4]),
        ("{a,c}/[^1]*.parquet", [2, 3]),
        ("a/_2.parquet", [2]),
        ("a", [1]),
        ("[ab]", [1, 4]),
    ],
)
def test_hidden_files_are_read_when_glob_matches_them_directly(
    spark, tmp_path, pattern, numbers
):
    paths = ["a/1.parquet", "a/_2.parquet", "a/.3.parquet", "b/4.parquet"]
    files = {
        path: shard([{"n": number}], {"n": LONG})
        for number, path in enumerate(paths, 1)
    }
    root = write_files(
        tmp_path, files | {"a/_SUCCESS": b"", "a/._SUCCESS.crc": b"made-up checksum"}
    )
    assert_same_rows(
        read_parquet(spark, f"{root}/{pattern}"), [(number,) for number in numbers]
    )


def write_landing_files(data_dir, files):
    archive_rows = [
        {
            "path": f"export/d1/{name}",
            "content": files[name],
            "modified_at": timestamp_at(),
        }
        for name in files
    ]
    return write_tables(data_dir, {"review_files": archive_rows})


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (scans.parquet_glob_scan, "total_votes"),
        (scans.parquet_merged_schema_scan, "total_votes"),
        (product_summary_from_files, "grand_total_votes"),
        (all_sources_summary, "grand_total_votes"),
        (review_files_compaction, "total_votes_sum"),
    ],
)
def test_jobs_read_hidden_shards_and_fail_if_one_is_corrupt(
    spark, tmp_path, query, column
):
    votes_by_file = {"x.parquet": 1, "_x.parquet": 10, ".x.parquet": 100}
    files = {
        name: shard([make_review(total_votes=count)])
        for name, count in votes_by_file.items()
    }
    assert (
        sum(
            row[column]
            for row in query(
                spark, write_landing_files(tmp_path / "sound", files)
            ).collect()
        )
        == 111
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="_bad.parquet"):
        query(
            spark,
            write_landing_files(
                tmp_path / "damaged",
                files | {"_bad.parquet": make_corrupt_shards()["cut_off"]},
            ),
        ).collect()


@pytest.mark.parametrize("name", ["_x.parquet", ".x.parquet"])
def test_schema_can_be_inferred_from_hidden_shard(spark, tmp_path, name):
    data_dir = write_landing_files(
        tmp_path,
        {
            name: shard([make_review()], {"review_id": TEXT}),
            "x.parquet": shard([make_review()]),
        },
    )
    assert_same_rows(scans.parquet_glob_scan(spark, data_dir), [("r",), ("r",)])


def test_job_fails_on_missing_required_column(spark, tmp_path):
    columns = {
        name: dtype for name, dtype in SHARD_COLUMNS.items() if name != "total_votes"
    }
    with pytest.raises(ValueError, match="total_votes"):
        clean_reviews_export(
            spark,
            write_files(tmp_path, {"reviews.parquet": shard([make_review()], columns)}),
        )


def test_source_path_preserves_special_characters(spark, tmp_path):
    paths = [
        "a b/100%.parquet",
        "é+ü/x%20y.parquet",
        "day=1/[1]#?.parquet",
        "a b/_ %.parquet",
        "_c/.d.parquet",
    ]
    root = write_files(
        tmp_path / "landing zone+1", dict.fromkeys(paths, shard([make_review()]))
    )
    paths_df = read_parquet(spark, f"{root}/*/*.parquet").select(
        source_path(spark, root)
    )
    assert_same_rows(paths_df, [(path,) for path in paths])


def test_scans_return_all_rows_from_exported_shards(spark, sample_dir):
    shards = read_archived_shards(sample_dir, "export/")
    rows = [
        row | {"path": path}
        for path, table in shards.items()
        for row in table.to_pylist()
    ]
    unmerged_df = scans.parquet_glob_scan(spark, sample_dir)
    merged_df = scans.parquet_merged_schema_scan(spark, sample_dir)
    assert unmerged_df.columns == shards[min(shards)].column_names
    assert merged_df.columns == [
        "path",
        *unmerged_df.columns,
        "verified_purchase",
        "review_date",
    ]
    for df in (unmerged_df, merged_df):
        assert_same_rows(df, [map(row.get, df.columns) for row in rows])


def test_round_trip_preserves_nested_types(spark, awkward_dir, tmp_path):
    products_df = read_table(spark, awkward_dir, "products").selectExpr(
        "*", "map('tags', tags) AS extras"
    )
    write_parquet(products_df.repartition(3), f"{tmp_path}/out")
    reloaded_df = read_parquet(spark, f"{tmp_path}/out")
    assert reloaded_df.dtypes == products_df.dtypes
    assert_same_rows(reloaded_df, products_df.collect())


def test_write_to_existing_directory_requires_explicit_save_mode(spark, tmp_path):
    output_dir = f"{tmp_path}/out[1]"
    write_parquet(spark.range(3), output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        write_parquet(spark.range(1), output_dir)
    assert write_parquet(spark.range(2), output_dir, "append").count() == 5
    assert write_parquet(spark.range(1), output_dir, "overwrite").count() == 1


def test_writing_empty_table_preserves_schema(spark, tmp_path):
    write_parquet(make_dataframe(spark, [], "products"), f"{tmp_path}/out")
    assert (
        read_parquet(spark, f"{tmp_path}/out").dtypes
        == make_dataframe(spark, [], "products").dtypes
    )


def test_archives_are_restored_byte_for_byte(spark):
    files = {"a/_SUCCESS": b"", "a/b c/data.gz": b"\x00\xff", "top": b"x"}
    root = unpack_files(
        make_dataframe(
            spark,
            [{"path": path, "content": files[path]} for path in files],
            "review_files",
        )
    )
    root = Path(root.removeprefix("file:"))
    assert {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    } == files


@pytest.mark.parametrize("path", ["../escaped", "/absolute", "a//b"])
def test_unpack_rejects_path_traversal_and_malformed_paths(spark, path):
    with pytest.raises(PySparkException, match="not a plain relative path"):
        unpack_files(
            make_dataframe(spark, [{"path": path, "content": b"x"}], "review_files")
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(conf={"spark.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
