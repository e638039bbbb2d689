import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from signalyard.llm import queries
from signalyard.llm.language_id import fit_dictionaries, identify_language
from signalyard.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)


def generate_language_sample(seed, num_words):
    """Generate text in a synthetic language with long words. Uppercase it to simulate a second language."""
    digests = (
        hashlib.md5(word.encode()).hexdigest()[:8]
        for word in generate_text(seed, num_words).split()
    )
    return " ".join(digests).translate(str.maketrans("0123456789", "ghijklmnop"))


DICTIONARIES = {
    "low": generate_language_sample(1, 5000).encode(),
    "high": generate_language_sample(1, 5000).upper().encode(),
}


def test_predicts_language_of_held_out_documents(spark, tables):
    predictions = collect_by_doc_id(queries.predicted_languages(spark, tables))
    documents = read_table_rows(tables, "documents")
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {i for i, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert len(predictions) == len(documents) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) > 0.9 * len(held_out)


def test_held_out_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df = queries.read(spark, small_tables, "documents").withColumn(
        "lang", masked_lang
    )
    docs_df.repartition(5).write.parquet(table_path(str(tmp_path), "documents"))
    assert_same_rows(
        *(
            queries.predicted_languages(spark, data_dir)
            for data_dir in (small_tables, str(tmp_path))
        )
    )


def test_rejects_low_margin_predictions_and_scores_full_text(spark):
    ambiguous_text = " ".join(
        f"{word} {word.upper()}" for word in generate_language_sample(2, 1500).split()
    )
    texts = [
        ambiguous_text,
        f"{generate_language_sample(3, 5000)} {generate_language_sample(4, 9000).upper()}",
        "z",
        "12 + 3_4 !",
    ]
    predictions = collect_by_doc_id(
        identify_language(make_documents_df(spark, enumerate(texts)), DICTIONARIES)
    )
    assert (predictions[0]["rejected"], predictions[0]["lang"]) == (True, "und")
    assert (predictions[1]["rejected"], predictions[1]["lang"]) == (False, "high")
    assert (
        predictions[2]["best_lang"],
        predictions[2]["score"],
        predictions[2]["lang"],
    ) == ("high", 0, "und")
    assert predictions[3]["best_lang"] == "und"


@pytest.mark.parametrize("languages", [["low", "high"], ["low"], []])
def test_handles_edge_case_documents(spark, languages):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_language_sample(2, 20)),
        (2, generate_language_sample(3, 70_000)),
    ]
    rows = collect_rows(
        identify_language(
            make_documents_df(spark, documents),
            {lang: DICTIONARIES[lang] for lang in languages},
        )
    )
    predictions = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(documents)
    assert {
        (predictions[i]["best_lang"], predictions[i]["score"])
        for i in (9001, 9002, 9003)
    } == {("und", 0)}
    assert {predictions[i]["lang"] for i in (1, 2)} == {"low" if languages else "und"}


def test_fit_dictionaries_enforces_limits_and_skips_invalid_rows(spark):
    lang_col = F.expr(
        "CASE WHEN doc_id BETWEEN 9001 AND 9003 THEN 'blank' WHEN doc_id > 9005 THEN 'low' END"
    )
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn("lang", lang_col)
    assert {
        lang: len(dictionary)
        for lang, dictionary in fit_dictionaries(docs_df, "lang", 2, 100).items()
    } == {"low": 201}
    assert (
        fit_dictionaries(docs_df.limit(0)) == {}
        and identify_language(docs_df.limit(0), {}).collect() == []
    )
    with pytest.raises(ValueError):
        fit_dictionaries(
            docs_df.withColumn("lang", F.col("doc_id").cast("string")), max_languages=2
        )
