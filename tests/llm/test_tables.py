"""Tests for intermediate tables materialized in the shared directory."""

from pathlib import Path

from wattloom.llm.tables import stored, tidy


def get_input_files(df):
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_tidy_deletes_intermediate_files_and_preserves_session_config(spark):
    intermediate_files = []
    original_conf = spark.conf.getAll

    @tidy
    def double_ids(df):
        intermediate_df = stored(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(get_input_files(intermediate_df))
        return intermediate_df.filter("id > 0")

    input_df = stored(spark.range(3))
    assert sorted(row.id for row in double_ids(input_df).collect()) == [2, 4]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert input_df.count() == 3 and spark.conf.getAll == original_conf
