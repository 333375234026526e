import random
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetmetrics.llm.sentence_pieces import decode
from fleetmetrics.storage.scratch import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_sentence(
    seed, n_words, syllables=("the", "ing", "er", "an", "sh", "ou", "ly")
):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


FOOTER = make_sentence(100, 8)
QUESTION = make_sentence(101, 20)
TEXTS = {
    1: f"{make_sentence(1, 80)}\n{FOOTER}",
    2: f"{make_sentence(2, 80)}\n{FOOTER}",
    3: "12345 !!!",
    4: make_sentence(4, 3000),
    5: make_sentence(4, 3000) + " more",
    6: f"{make_sentence(6, 60)} {QUESTION}",
    7: f"{make_sentence(7, 2000)} {QUESTION}",
    8: make_sentence(8, 80, ("ción", "os", "ña", "que", "do")),
}


def table(spark, rows):
    records = [
        (n, text, "es" if n == 8 else "en", "web", len(text or "")) for n, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = table(spark, TEXTS.items())
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        assert (
            docs.dtypes == input_df.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        ids_by_stage.append(set(collect_by_doc_id(docs, "text")))
    assert [TEXTS.keys() - ids for ids in ids_by_stage] == [{3}, {3}, {3, 5}, {3, 5, 6}]


def test_output_decodes_to_cleaned_texts(spark, folder, piece_model):
    texts = collect_by_doc_id(
        decode(corpus_pipeline.run(spark, folder), piece_model), "text"
    )
    assert texts == {doc_id: TEXTS[doc_id] for doc_id in (1, 4, 7, 8)} | {
        2: make_sentence(2, 80)
    }


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def fail_on_write(spark, docs, sf_dir):
        return docs.withColumn(
            "text", F.raise_error("stopped for the test").cast("string")
        )

    def run_with_failing_stages(*stage_names):
        stages = dict(corpus_pipeline.STAGES) | dict.fromkeys(
            stage_names, fail_on_write
        )
        with monkeypatch.context() as patch:
            patch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
            corpus_pipeline.main([input_dir, f"{tmp_path}/stages"], spark)

    input_dir = shutil.copytree(folder, f"{tmp_path}/corpus")
    with pytest.raises(Exception, match="stopped for the test"):
        run_with_failing_stages("simhash_near_dedup")
    run_with_failing_stages("language_id", "line_dedup")
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        "77655"
    )

    table(spark, [(9, make_sentence(9, 80))]).write.parquet(
        f"{input_dir}/documents.parquet", "append"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_with_failing_stages("language_id")


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 4),
        ("line_dedup", 10),
        ("simhash_near_dedup", 3),
        ("benchmark_decontamination", 10),
        ("sentencepiece", 10),
    ],
)
def test_each_stage_handles_edge_case_inputs(spark, folder, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, TEXTS[1]),
        (1, TEXTS[1]),
        (None, TEXTS[1]),
        (2, make_sentence(2, 200_000)),
    ]
    nulls_df = spark.createDataFrame([(None,) * 5], DOCUMENTS_SCHEMA)
    docs = table(spark, [*rows, *enumerate(EDGE_CASE_TEXTS[:5], start=20)]).union(
        nulls_df
    )
    docs = with_conflicting_columns(
        docs, "score", "n_dropped", "row", "row_key", "fingerprint", "name"
    )
    result = materialize(stage(spark, docs, folder))
    assert result.count() == n_kept
    if name != "sentencepiece":
        assert (
            result.dtypes == docs.dtypes
            and result.filter("n_dropped != score").isEmpty()
        )
    assert stage(spark, docs.limit(0), folder).count() == 0
