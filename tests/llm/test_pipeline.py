from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pacegate.storage.tables import stored
from tests.llm.corpus import collect_by_id, table, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BOILERPLATE_LINE = "This line is printed at the foot of a great many documents."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    question = generate_text(rng, 15)
    duplicate_text = generate_text(rng, 80)
    texts = {
        **{i: f"{generate_text(rng, 60)}\n{BOILERPLATE_LINE}" for i in range(5)},
        10: "too short",
        11: None,
        12: "spam and eggs " * 30,
        13: generate_text(rng, 40).replace(" ", " | "),
        20: f"{duplicate_text}\n{BOILERPLATE_LINE}",
        21: duplicate_text.replace(" ", "\t"),
        30: f"{generate_text(rng, 30)} {question}",
        40: f"{generate_text(rng, 2000)}\n{BOILERPLATE_LINE}",
        None: generate_text(rng, 60),
    }
    rows = [
        (i, text, None, "site" if i else None, len(text or ""))
        for i, text in texts.items()
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows + rows[:2])
    extra_columns = {
        name: lit("extra")
        for name in ("kept", "dropped", "document", "component_id", "hits", "length")
    }
    docs.withColumns(extra_columns).write.parquet(f"{path}/documents.parquet")
    table(spark, "item_id BIGINT, text STRING", [(1, question)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    input_docs = docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append(collect_by_id(docs))

    clean_ids = [0, 1, 2, 3, 4, 20, 40]
    assert [sorted(rows.keys() - clean_ids) for rows in stage_outputs] == [
        [21, 30],
        [21, 30],
        [30],
        [],
    ]
    assert sorted(stage_outputs[-1]) == clean_ids
    assert [
        i for i, row in stage_outputs[-1].items() if BOILERPLATE_LINE in row.text
    ] == [40]
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"extra"}
        for row in stage_outputs[-1].values()
    )


def test_pipeline_packs_clean_documents_despite_executor_loss(
    spark, folder, lose_executors
):
    packed = corpus_pipeline.run(spark, folder)
    lose_executors()
    chunks = packed.collect()
    assert {chunk.doc_id for chunk in chunks} == {0, 1, 2, 3, 4, 20, 40}
    assert all(
        len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 2048
        for chunk in chunks
    )
    assert max(chunk.piece for chunk in chunks) > 0


def test_all_stages_handle_empty_input(spark, folder):
    docs = table(spark, DOCUMENTS_SCHEMA, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
    assert docs.collect() == []
