"""Every job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

import pytest

from tessera.plans import flight_jobs, index_jobs, text_jobs, text_sql
from tessera.streaming import jobs as stream_jobs

from conftest import assert_same_rows

CASES = [
    (text_jobs.corpus_latest_versions, text_sql.CORPUS_LATEST_VERSIONS_SQL),
    (stream_jobs.corpus_latest_versions, text_sql.CORPUS_LATEST_VERSIONS_SQL),
    (text_jobs.base_name_collisions, text_sql.BASE_NAME_COLLISIONS_SQL),
    (text_jobs.corpus_line_scan, text_sql.CORPUS_LINE_SCAN_SQL),
    (text_jobs.tokens_split, text_sql.TOKENS_SPLIT_SQL),
    (text_jobs.term_counts_split, text_sql.TERM_COUNTS_SPLIT_SQL),
    (stream_jobs.stream_term_counts, text_sql.TERM_COUNTS_SPLIT_SQL),
    (text_jobs.term_counts_stop_all, text_sql.TERM_COUNTS_STOP_ALL_SQL),
    (text_jobs.term_counts_squash, text_sql.TERM_COUNTS_SQUASH_SQL),
    (text_jobs.doc_lengths, text_sql.DOC_LENGTHS_SQL),
    (text_jobs.doc_term_lists, text_sql.DOC_TERM_LISTS_SQL),
    (text_jobs.vocabulary_top_peak, text_sql.VOCABULARY_TOP_PEAK_SQL),
    (text_jobs.vocabulary_top_total, text_sql.VOCABULARY_TOP_TOTAL_SQL),
    (text_jobs.vocabulary_top_split, text_sql.VOCABULARY_TOP_SPLIT_SQL),
    (text_jobs.vocabulary_file_scan, text_sql.VOCABULARY_FILE_SCAN_SQL),
    (text_jobs.vocabulary_file_build, text_sql.VOCABULARY_FILE_BUILD_SQL),
    (text_jobs.tf_postings, text_sql.TF_POSTINGS_SQL),
    (stream_jobs.index_incremental_upsert, text_sql.TF_POSTINGS_SQL),
    (text_jobs.inverted_index, text_sql.INVERTED_INDEX_SQL),
    (text_jobs.posting_list_lengths, text_sql.POSTING_LIST_LENGTHS_SQL),
    (index_jobs.index_build_text, text_sql.INDEX_TEXT_POSTINGS_SQL),
    (index_jobs.index_build_parquet, text_sql.INDEX_POSTINGS_SQL),
    (text_jobs.dense_index, text_sql.DENSE_INDEX_SQL),
    (text_jobs.pair_similarity, text_sql.PAIR_SIMILARITY_SQL),
    (text_jobs.pair_similarity_squash, text_sql.PAIR_SIMILARITY_SQUASH_SQL),
    (text_jobs.top_similar_pairs, text_sql.TOP_SIMILAR_PAIRS_SQL),
    (text_jobs.top_similar_pairs_documents, text_sql.TOP_SIMILAR_PAIRS_DOCUMENTS_SQL),
    (text_jobs.top_match_per_document, text_sql.TOP_MATCH_PER_DOCUMENT_SQL),
    (text_jobs.dense_similarity, text_sql.DENSE_SIMILARITY_SQL),
    (text_jobs.similarity_rows, text_sql.SIMILARITY_ROWS_SQL),
    (text_jobs.corpus_similarity_report, text_sql.CORPUS_SIMILARITY_REPORT_SQL),
    (text_jobs.top_similar_pairs_squash, text_sql.TOP_SIMILAR_PAIRS_SQUASH_SQL),
    (text_jobs.dense_sorted_scores, text_sql.DENSE_SORTED_SCORES_SQL),
    (text_jobs.top_partners_per_document, text_sql.TOP_PARTNERS_PER_DOCUMENT_SQL),
    (text_jobs.document_keywords, text_sql.DOCUMENT_KEYWORDS_SQL),
    (index_jobs.archive_matches_per_document, index_jobs.ARCHIVE_MATCHES_SQL),
    (flight_jobs.carrier_delay_vs_expected, flight_jobs.CARRIER_DELAY_VS_EXPECTED_SQL),
    (flight_jobs.delay_minutes_by_cause, flight_jobs.DELAY_MINUTES_BY_CAUSE_SQL),
    (index_jobs.index_line_quarantine, index_jobs.INDEX_LINE_QUARANTINE_SQL),
    (index_jobs.index_text_to_parquet, index_jobs.INDEX_TEXT_TO_PARQUET_SQL),
    (index_jobs.index_merge, index_jobs.INDEX_MERGE_SQL),
    (index_jobs.similarity_from_text_index, index_jobs.SIMILARITY_FROM_TEXT_INDEX_SQL),
    (index_jobs.similarity_from_parquet_index, index_jobs.SIMILARITY_FROM_STORE_SQL),
    (index_jobs.similarity_from_snappy_index, index_jobs.SIMILARITY_FROM_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [(text_jobs.term_counts_split, text_sql.TERM_COUNTS_SPLIT_SQL),
                                     (text_jobs.doc_lengths, text_sql.DOC_LENGTHS_SQL),
                                     (text_jobs.pair_similarity, text_sql.PAIR_SIMILARITY_SQL),
                                     (index_jobs.index_text_scan, index_jobs.INDEX_TEXT_SCAN_SQL)],
                         ids=["term_counts_split", "doc_lengths", "pair_similarity", "index_text_scan"])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
