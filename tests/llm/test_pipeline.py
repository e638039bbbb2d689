from pyspark.sql import functions as F

import corpus_pipeline
from signalyard.llm.queries import read
from signalyard.sources.tables import table_path
from signalyard.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)


def write_tables(spark, data_dir, documents, labels, benchmark_items):
    docs_df = make_documents_df(spark, documents).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))
    make_labels_df(spark, "toxic", labels).write.parquet(table_path(data_dir, "labels"))
    make_documents_df(spark, benchmark_items, "item_id").write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = str(tmp_path)
    benchmark_text = generate_text(700, 30)
    clean_docs = [
        (i, f"{generate_text(500, 12)}\n{generate_text(i, 80)}") for i in range(60)
    ]
    # "blarg" is a placeholder for a toxic term.
    toxic_docs = [(i, f"{generate_text(i, 80)} blarg blarg") for i in range(100, 121)]
    docs_to_drop = [
        (200, clean_docs[5][1]),
        (201, generate_text(6, 80).upper()),
        (202, f"{generate_text(202, 80)} {benchmark_text}"),
    ]
    labels = [(i, 0) for i in range(50)] + [(i, 1) for i in range(100, 120)]
    write_tables(
        spark,
        data_dir,
        clean_docs + toxic_docs + docs_to_drop + EDGE_CASE_DOCUMENTS,
        labels,
        [(1, benchmark_text)],
    )

    docs_df = read(spark, data_dir, "documents")
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(100, 121)), {200}, {201, 9002, 9003}, {202}]
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == expected_dropped_ids
        docs_df = filtered_df
    texts_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert texts_by_id[0][0] == clean_docs[0][1] and texts_by_id[1] == (
        generate_text(1, 80),
        len(generate_text(1, 80)),
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        corpus_pipeline.pack(spark, docs_df, data_dir),
    )


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
