"""Tests for the built-in corpus queries and the pipeline, using the sample documents."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storetally.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, "word_statistics"),
        (queries.source_mix, "source_targets"),
    ],
)
def test_query_matches_reference_sql_on_shared_columns(spark, folder, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        reference = connection.sql(
            (queries.SQL_FOLDER / f"{statement}.sql").read_text()
        )
        actual = sorted(query(spark, folder).select(*reference.columns).collect())
        expected = sorted(reference.fetchall())
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_shards_report_size_and_checksum(spark, folder):
    texts = dict(
        queries.read_table(spark, folder)
        .select("doc_id", F.col("text").cast("binary"))
        .collect()
    )
    shard_rows = queries.shuffled_shards(spark, folder).collect()
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law) for row in shard_rows
    } == expected
    assert sorted(row.slot * 16 + row.shard for row in shard_rows) == list(
        range(len(texts))
    )


def test_pii_summary_sorts_spans_by_kind_then_start(spark):
    untrained_model = pii.fit_pii_model(
        spark.createDataFrame([], f"text string, spans {pii.SPANS_SCHEMA}")
    )
    # The IP and email addresses are synthetic.
    docs = documents(spark, ["10.0.0.1 a@example.org b@example.org", None])
    expected_spans = "email:9:22,email:23:36,ip:0:8"
    assert list(map(tuple, queries.summarize_pii(docs, untrained_model).collect())) == [
        (
            0,
            2,
            1,
            0,
            0,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, samples, tmp_path):
    clean_rows = [(i, generate_text(i, 200), f"source{i % 3}") for i in range(30)]
    rows = [(i, f"{text}\nPage {i} of 30", source) for i, text, source in clean_rows]
    # The insults are synthetic test data.
    rows += [
        (40, f"{generate_text(40, 50)} idiot moron scum loser"),
        (41, clean_rows[5][1].replace(" ", "\n")),
        (42, rows[6][1]),
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS[:3]] + [rows[7]]
    docs = with_clashing_columns(documents(spark, rows), "toxic").withColumn(
        "n_chars", F.length("text")
    )
    results = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, str(samples / "sf0.01")).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.collect()

    assert Counter(row.doc_id for row in results["toxicity"]) == Counter(
        row[0] for row in rows if row[0] != 40
    )
    deduplicated = {
        row.doc_id: (row.text, row.n_chars) for row in results["line_dedup"]
    }
    assert all(deduplicated[i] == (text, len(text)) for i, text, _ in clean_rows[1:])
    assert Counter(row.doc_id for row in results["simhash_near_dedup"]) == Counter(
        [*range(30), None]
    )
    expected_counts = {
        "source0": 30 * 5 / 8,
        "source1": 30 * 2 / 8,
        "source2": 30 * 1 / 8,
    }
    assert Counter(row.source for row in results["mixing"]) == pytest.approx(
        expected_counts, abs=1
    )
    packed_counts = Counter(
        segment.doc_id for segment in results["packing"] if segment.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in results["mixing"])
    assert all(
        zlib.crc32(segment.ids) == segment.ids_crc32 for segment in results["packing"]
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
