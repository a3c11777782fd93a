"""Tests for the built-in corpus queries and the pipeline, using generated data and small edge-case tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slideloom.llm import queries
from slideloom.llm.tokenizer import resolve_tokenizer_path
from slideloom.runtime import create_local_df, materialise
from tests.helpers import assert_rows_equal, group_by, table_rows
from tests.llm.samples import make_edge_case_rows, generate_text
from tests.llm.test_alignment import reference_alignment, reference_link_stats
from tests.llm.test_resampling import reference_resample
from tests.llm.test_toxicity import INSULTS, insert_words


def run_reference_sql(data_dir, query_name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.execute(queries.reference_sql(query_name)).fetchall()


def write_corpus(spark, data_dir, rows, labels):
    docs_df = create_local_df(spark, rows, "doc_id long, text string, source string")
    docs_df.selectExpr("*", "1 AS slot", "2 AS score").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return queries.read_corpus_table(spark, str(data_dir), "documents")


def test_balanced_shards_match_reference_sql(spark, generated_dir):
    shards_df = materialise(queries.balanced_shards(spark, generated_dir))
    assert_rows_equal(
        shards_df.drop("text_crc32"),
        run_reference_sql(generated_dir, "balanced_shards"),
    )
    checksums = [
        (row.doc_id, zlib.crc32(row.text.encode()))
        for row in table_rows(generated_dir, "documents")
    ]
    assert_rows_equal(shards_df.select("doc_id", "text_crc32"), checksums)


def test_exact_search_matches_reference_sql(spark, generated_dir):
    assert_rows_equal(
        queries.exact_top_k(spark, generated_dir),
        run_reference_sql(generated_dir, "exact_top_k"),
    )


def test_extracts_exact_article_text_from_generated_pages(spark, generated_dir):
    def extract_article(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("<article>.*</article>", html, re.S)[0]
                )
            ).split()
        )

    expected = [
        (row.page_id, extract_article(row.html))
        for row in table_rows(generated_dir, "pages")
    ]
    assert_rows_equal(
        queries.main_texts(spark, generated_dir).select("page_id", "text"), expected
    )


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, generated_dir):
    labels = {row.doc_id: row.toxic for row in table_rows(generated_dir, "labels")}
    held_out_rows = [
        row
        for row in queries.toxicity_scores(spark, generated_dir).collect()
        if row.held_out
    ]
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in held_out_rows
        if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert (
        np.mean([row.predicted for row in held_out_rows if labels.get(row.doc_id)])
        >= 0.8
    )


def test_language_detection_accuracy_on_held_out_documents(spark, generated_dir):
    docs_by_id = {row.doc_id: row for row in table_rows(generated_dir, "documents")}
    predictions_df = queries.document_languages(spark, generated_dir)
    assert predictions_df.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = predictions_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(docs_by_id)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_importance_sample_matches_python_and_sql_references(spark, generated_dir):
    docs = [(row.doc_id, row.text) for row in table_rows(generated_dir, "documents")]
    expected = reference_resample(
        docs, [row.text for row in table_rows(generated_dir, "benchmark")]
    )
    actual = queries.importance_sample(spark, generated_dir).toArrow()
    assert_rows_equal(actual, [(row[0], *row[2:]) for row in expected])
    assert_rows_equal(actual, run_reference_sql(generated_dir, "importance_sample"))


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Write a corpus of edge-case texts with unique IDs and return its directory and the texts by ID."""
    data_dir = tmp_path_factory.mktemp("small")
    texts = dict(enumerate(text for _, text in make_edge_case_rows()))
    write_corpus(spark, data_dir, [(*row, None) for row in texts.items()], [])
    return str(data_dir), {doc_id: text or "" for doc_id, text in texts.items()}


def test_token_counts_flag_documents_exceeding_context_length(spark, small):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    counts_by_id = {
        doc_id: (len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in small[1].items()
    }
    assert_rows_equal(
        queries.token_counts(spark, small[0]),
        [
            (doc_id, *counts, counts[1] > 1024)
            for doc_id, counts in counts_by_id.items()
        ],
    )


def test_lattice_scores_train_on_ninety_percent_split(spark, small):
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 10 == 0, len(text.encode().split()) + 1)
        for doc_id, text in small[1].items()
    ]
    n_train_tokens = sum(
        n_tokens for _, is_held_out, n_tokens in rows if not is_held_out
    )
    scores_df = queries.lattice_scores(spark, small[0]).select(
        "doc_id", "held_out", "n_tokens", "train_tokens"
    )
    assert_rows_equal(scores_df, [(*row, n_train_tokens) for row in rows])


def test_simhash_groups_duplicates_and_blank_texts(spark, small):
    rows = queries.simhash_groups(spark, small[0]).collect()
    first_id_by_words = {}
    expected = {
        doc_id: first_id_by_words.setdefault(tuple(text.encode().split()), doc_id)
        for doc_id, text in small[1].items()
    }
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert all(
        re.fullmatch("0{16}" if row.doc_id < 3 else "[0-9a-f]{16}", row.fingerprint)
        for row in rows
    )


def test_packed_sequences_include_token_id_checksums(spark, small):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("word_bpe_49k.json"))
    )
    expected = []
    for doc_id, text in small[1].items():
        token_ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc_id, piece_index, 2048 * piece_index, len(tokens), zlib.crc32(tokens))
            for piece_index, tokens in pieces
        ]
    rows = queries.packed_sequences(spark, small[0]).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert len({row.sequence_id for row in rows}) == -(
        -sum(row.length for row in rows) // 2048
    )


def test_token_alignments_include_group_hashes(spark, small):
    alignments = [reference_alignment(text) for text in small[1].values()]
    link_stats, _ = reference_link_stats([alignment[4] for alignment in alignments])
    digests = [
        alignment[3] and hashlib.sha256(alignment[3].encode()).hexdigest()
        for alignment in alignments
    ]
    expected = [
        (doc_id, *alignments[doc_id][:3], *link_stats[doc_id], digests[doc_id])
        for doc_id in small[1]
    ]
    assert_rows_equal(queries.token_alignments(spark, small[0]), expected)


def test_projected_neighbours_recall_on_generated_vectors(spark, generated_dir):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in table_rows(generated_dir, "embeddings")
    }
    results_by_query = group_by(
        queries.projected_neighbours(spark, generated_dir).collect(),
        lambda row: row.query_id,
    )
    hits = []
    assert sorted(results_by_query) == sorted(
        vec_id for vec_id in vectors if vec_id % 100 == 0
    )
    for query_id, rows in results_by_query.items():
        distances = {
            vec_id: np.linalg.norm(vector - vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows]
        )
        hits += [
            vec_id in {row.vec_id for row in rows}
            for vec_id in sorted(distances, key=distances.get)[:10]
        ]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.source_mix])
def test_native_query_plans_have_no_python_operators(
    spark, generated_dir, query, capsys
):
    query(spark, generated_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    clean = [
        (100 + n, generate_text(60, 1000 + n), "web" if n % 5 else "books")
        for n in range(250)
    ]
    toxic = [
        (400 + n, insert_words(generate_text(60, 2000 + n), INSULTS, n), "web")
        for n in range(50)
    ]
    duplicates = [
        (500 + n, text.replace("a", "A"), "web")
        for n, (_, text, _) in enumerate(clean[:9])
    ]
    edge_cases = [(*row, None) for row in make_edge_case_rows()]
    labels = [(row[0], 0) for row in clean[:200]] + [(row[0], 1) for row in toxic[:40]]
    docs_df = write_corpus(
        spark, tmp_path, clean + toxic + duplicates + edge_cases, labels
    )

    stage_outputs, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(
            docs_df.orderBy("_metadata.file_name", "_metadata.row_index").collect()
        )
    filtered_ids, deduplicated_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in stage_outputs
    )
    mix_order = [row.doc_id for row in stage_outputs[2]]
    first_doc_positions = [
        mix_order.index(row.doc_id) for row in stage_outputs[3] if row.offset == 0
    ]
    assert first_doc_positions == sorted(first_doc_positions)
    assert filtered_ids == {row[0] for row in clean + duplicates + edge_cases}
    # Blank texts 1 and 2 are dropped as duplicates of 0, and long text 30 as a duplicate of 29.
    assert deduplicated_ids == {row[0] for row in clean + edge_cases} - {1, 2, 30}
    assert (
        {row[0] for row in clean if row[2] == "web"}
        > deduplicated_ids - mixed_ids
        > set()
    )
    assert packed_ids == mixed_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
