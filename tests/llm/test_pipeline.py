"""Tests for the corpus pipeline stages, in isolation and end to end."""

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from corpus_pipeline import STAGES
from tallywatch.llm.queries import read_table
from tallywatch.scratch import materialize
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose


def test_each_stage_removes_its_targets_and_keeps_clean_documents(
    spark, cluttered, sample
):
    labelled_df = read_table(spark, sample, "documents").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    (toxic_text,) = max(
        collect_tuples(
            labelled_df.filter(
                "toxic = 1 AND quality = 1 AND lang = 'en' AND n_chars > 2000"
            ),
            "text",
        )
    )
    clean_text = generate_prose(1, 100)
    long_text = generate_prose(2, 3000)
    passage = generate_prose(3, 60)
    texts = [
        f"{clean_text}\nHome | News | Shop",
        "junk! " * 80,
        toxic_text,
        long_text,
        f"{long_text} Added.",
    ]
    texts += [
        f"{generate_prose(4, 60)}\n{passage}",
        f"{passage}\n{generate_prose(5, 60)}",
    ]
    rows = [
        (doc_id, text, len(text or ""))
        for doc_id, text in [*enumerate(texts), *EDGE_CASE_ROWS]
    ]
    docs_df = cluttered(rows, "doc_id long, text string, n_chars long")

    input_dtypes, texts_by_stage = docs_df.dtypes, []
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample), name).rows
        assert docs_df.dtypes == input_dtypes
        assert all(
            row["n_chars"] == len(row["text"]) and row["score"] == "extra"
            for row in collect_rows(docs_df)
        )
        texts_by_stage.append(
            dict(
                collect_tuples(
                    docs_df.filter("doc_id BETWEEN 0 AND 9"), "doc_id", "text"
                )
            )
        )
    assert [list(texts_by_id) for texts_by_id in texts_by_stage[:3]] == [
        [0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 3, 5, 6],
    ]
    assert texts_by_stage[3] == {
        0: clean_text,
        3: long_text,
        5: generate_prose(4, 60),
        6: generate_prose(5, 60),
    }
    packed_df = corpus_pipeline.pack(spark, docs_df, sample)
    assert collect_tuples(packed_df.filter("start = 0"), "doc_id") == collect_tuples(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize(
    "name, staying",
    [(name, count) for (name, _), count in zip(STAGES, [5, 15, 11, 15, 15])],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, cluttered, sample, name, staying
):
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = cluttered([(1, None)]).withColumn(
        "text", expr("string(X'6120FFC3206220E2')")
    )
    docs_df = (
        cluttered(EDGE_CASE_ROWS)
        .union(invalid_utf8_df)
        .withColumns({"nothing": lit(None), "tags": expr("map('a', 1)")})
    )
    rows = dict(STAGES)[name](spark, docs_df, sample).drop("text").collect()
    assert sum(row.asDict().get("start", 0) == 0 for row in rows) == staying


@pytest.mark.parametrize("wanted", ["true", "false"])
def test_run_packs_most_documents_and_handles_empty_corpus(
    spark, sample, tmp_path, wanted
):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).filter(wanted).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    doc_count = read_table(spark, str(tmp_path), "documents").count()
    assert (
        0.5 * doc_count
        <= corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count()
        <= 0.8 * doc_count
    )
