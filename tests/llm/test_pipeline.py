"""Test the corpus pipeline with known cases for each stage. The texts and the toxic word are synthetic."""

from random import Random

import corpus_pipeline
from tests.builders import frame
from tests.comparison import sorted_rows
from tests.llm.corpus import generate_random_words, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, folder, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "src", None if text is None else len(text))
        for doc_id, text in texts
    ]
    add_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = Random(16)
    texts = {doc_id: " ".join(generate_random_words(rng, 80)) for doc_id in range(100)}
    benchmark_text = " ".join(generate_random_words(rng, 20))
    toxic_ids = range(60, 100)
    texts |= {doc_id: f"{texts[doc_id]} zwarp" for doc_id in toxic_ids}
    texts |= {
        1: f"{texts[1]}\nA footer of the site",
        3: f"{texts[0]} more",
        4: f"{texts[4]} {benchmark_text.upper()}",
    }
    texts |= {5: None, 6: "", None: "a row without an id"}
    unique_line, texts[2] = texts[2], f"a footer of the site\n{texts[2]}"
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(10, 90)]
    write_tables(
        spark, tmp_path, [*texts.items(), (7, texts[7])], labels, [(1, benchmark_text)]
    )

    monkeypatch.setattr(corpus_pipeline, "new_folder", lambda *_: tmp_path / "stages")
    plan_df = corpus_pipeline.run(spark, str(tmp_path))

    expected_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    remaining_ids = set(texts)
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [toxic_ids, [], [3], [4]]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{stage_name}")
        remaining_ids -= set(removed_ids)
        assert (
            stage_df.dtypes == expected_dtypes
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    assert sorted_rows(stage_df.filter("doc_id = 2").select("text", "n_chars")) == [
        (unique_line, len(unique_line))
    ]
    assert sorted_rows(plan_df.select("doc_id")) == sorted_rows(
        stage_df.select("doc_id")
    )


def test_empty_tables_produce_empty_plan(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
