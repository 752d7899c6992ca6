"""Tests for reading raw input files and listing storage containers."""

import pytest

from tests.builders import RAW_SCHEMA, make_df, make_raw_record, write_table
from tests.compare import collect_sorted_values
from tripmill.errors import MissingInputError, SchemaError
from tripmill.schema import RAW_TYPES
from tripmill.sources.listing import list_objects
from tripmill.sources.raw import read_raw, read_with_file_names


def raw_schema_without(*excluded_columns):
    return {
        name: dtype
        for name, dtype in RAW_SCHEMA.items()
        if name not in excluded_columns
    }


def test_read_raw_ignores_column_case_and_order(spark, tmp_path):
    schema = {name.upper(): dtype for name, dtype in reversed(RAW_SCHEMA.items())}
    row = {name.upper(): value for name, value in make_raw_record().items()}
    raw_df = read_raw(spark, write_table(tmp_path / "a.parquet", [row], schema))
    assert raw_df.columns == list(RAW_SCHEMA)
    assert collect_sorted_values(raw_df, "pulocationid") == [161]


def test_missing_optional_columns_are_null(spark, tmp_path):
    path = write_table(
        tmp_path / "a.parquet", [make_raw_record()], raw_schema_without("airport_fee")
    )
    assert collect_sorted_values(read_raw(spark, path), "airport_fee") == [None]


def test_schema_error_lists_missing_required_columns(spark, tmp_path):
    path = write_table(
        tmp_path / "a.parquet",
        [make_raw_record()],
        raw_schema_without("fare_amount", "mta_tax"),
    )
    with pytest.raises(SchemaError, match="fare_amount, mta_tax"):
        read_raw(spark, path)


@pytest.mark.parametrize("name", ["absent.parquet", ""])
def test_read_raw_raises_for_missing_file_or_empty_directory(spark, tmp_path, name):
    with pytest.raises(MissingInputError):
        read_raw(spark, str(tmp_path / name))


def test_missing_source_file_column_defaults_to_file_name(spark, tmp_path):
    file_names = ["a+b 100%.parquet", "dépôt.parquet"]
    for file_name in file_names:
        write_table(tmp_path / file_name, [make_raw_record()], RAW_TYPES)
    assert (
        collect_sorted_values(read_with_file_names(spark, str(tmp_path)), "source_file")
        == file_names
    )


def test_part_files_use_directory_name_as_source_file(spark, tmp_path):
    make_df(spark, [make_raw_record()], RAW_TYPES).write.parquet(
        str(tmp_path / "a b.parquet")
    )
    raw_df = read_with_file_names(spark, str(tmp_path / "a b.parquet"))
    assert collect_sorted_values(raw_df, "source_file") == ["a b.parquet"]


def test_read_raw_merges_schemas_across_files(spark, tmp_path):
    write_table(
        tmp_path / "a.parquet", [make_raw_record()], raw_schema_without("airport_fee")
    )
    write_table(tmp_path / "b.parquet", [make_raw_record(airport_fee=1.75)])
    assert collect_sorted_values(read_raw(spark, str(tmp_path)), "airport_fee") == [
        None,
        1.75,
    ]


def test_read_raw_rejects_files_with_conflicting_column_types(spark, tmp_path):
    write_table(tmp_path / "a.parquet", [make_raw_record()])
    write_table(
        tmp_path / "b.parquet",
        [make_raw_record()],
        {**RAW_SCHEMA, "vendorid": "double"},
    )
    with pytest.raises(SchemaError, match="column types"):
        read_raw(spark, str(tmp_path))


def test_list_objects_returns_names_relative_to_container(spark, tmp_path):
    file_path = tmp_path / "raw zone" / "trips" / "2024" / "dépôt 1.parquet"
    write_table(file_path, [make_raw_record()])
    container_paths = {
        "raw": str(tmp_path / "raw zone"),
        "processed": str(tmp_path / "absent"),
    }
    objects_df = list_objects(spark, container_paths)
    assert collect_sorted_values(
        objects_df, "container_name", "object_name", "size_bytes"
    ) == [("raw", "trips/2024/dépôt 1.parquet", file_path.stat().st_size)]
