import inspect

import pytest

from channelscope import cli
from channelscope.catalog import QUERIES
from channelscope.sources.store import StoredTable


@pytest.mark.parametrize("name", QUERIES)
def test_every_query_has_a_subcommand_with_help(name, capsys):
    assert list(inspect.signature(QUERIES[name]).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--input" in capsys.readouterr().out


def test_result_is_written_to_table_named_after_query(spark, small_dir, output):
    options = ["--input", small_dir, "--output", output, "--format=csv", "--places=1"]
    assert cli.main(["top_skus_per_channel", *options]) == 0
    stored_df = StoredTable(spark, f"{output}/top_skus_per_channel").read()
    assert {row.place for row in stored_df.collect()} == {1}
