import collections

import pytest

import corpus_pipeline
from channelscope.sources.store import StoredTable
from channelscope.sources.workspace import stage
from channelscope.sql_definitions import build_sql_definition
from tests.llm.corpus import assert_input_columns_preserved
from tests.support import (
    SimulatedCrash,
    collect_dicts,
    run_sql,
    inject_write_failure,
    read_stored_rows,
    read_table_rows,
)


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, medium_dir, tmp_path, output, monkeypatch
):
    inject_write_failure(monkeypatch, "mixing")
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, medium_dir, output)
    chunks = collect_dicts(corpus_pipeline.run(spark, medium_dir, output))
    assert {
        StoredTable(spark, f"{output}/{name}").version()
        for name, _ in corpus_pipeline.STAGES
    } == {1}
    stage_rows = {
        name: read_stored_rows(spark, f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }

    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(medium_dir, "documents")
    }
    for name in ("quality", "exact_dedup", "near_dedup"):
        assert all(row == docs_by_id[row["doc_id"]] for row in stage_rows[name])
    passed_ids = set(ids(stage_rows["quality"]))
    labels = read_table_rows(medium_dir, "labels")
    confusion_matrix = collections.Counter(
        (row["quality"], row["doc_id"] in passed_ids) for row in labels
    )
    assert (
        confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    )

    for upstream_name, name, query_name in [
        ("quality", "exact_dedup", "exact_duplicates"),
        ("exact_dedup", "near_dedup", "near_duplicates"),
    ]:
        StoredTable(spark, f"{output}/{upstream_name}").read().write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        sql_rows = run_sql(
            tmp_path / name, build_sql_definition(query_name)
        ).to_pylist()
        assert (
            ids(stage_rows[name])
            == ids(row for row in sql_rows if row["kept"])
            != ids(stage_rows[upstream_name])
        )

    id_counts = collections.Counter(ids(stage_rows["mixing"]))
    assert set(id_counts) < set(ids(stage_rows["near_dedup"])) and max(
        id_counts.values()
    ) in (2, 3)
    assert (
        len(
            {
                sum(len(row["text"].encode().split()) for row in stage_rows[name])
                for name in ("near_dedup", "mixing")
            }
        )
        == 1
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stage_rows["mixing"])
    assert ids(chunk for chunk in chunks if chunk["start"] == 0) == ids(
        stage_rows["mixing"]
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, tmp_path, request, table):
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = input_df = request.getfixturevalue(table)
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
    assert (
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
        .filter("start = 0")
        .count()
        == docs.count()
    )
    if table == "odd_docs":
        assert_input_columns_preserved(docs)
