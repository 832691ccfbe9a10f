"""Reference SQL (DuckDB) for the corpus, vocabulary, postings and similarity jobs.

Each constant states what one job returns, written independently of the Spark
plans, over views named after the stored tables.  The statements share common
table expressions, assembled below from named pieces.
"""

from __future__ import annotations

from tessera.functions.stop_words import ENGLISH

# The current corpus: newest delivery per path, id = base name.
_CURRENT = """cur AS (
  SELECT path, regexp_extract(path, '[^/]*$', 0) AS doc_id, max(modified_at) AS modified_at,
         arg_max(content, modified_at) AS content, count(*) AS n_deliveries
  FROM corpus_files GROUP BY path)"""

_STOP = "stop AS (SELECT DISTINCT word FROM stop_words)"

# Lines: cut at CR LF or one of the single break characters; a final break ends no line.
_LINES = r"""parts AS (
  SELECT path, doc_id, regexp_split_to_array(content, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]') AS p
  FROM cur),
lines AS (
  SELECT path, doc_id, unnest(range(1, len(a) + 1)) AS line_no, unnest(a) AS line
  FROM (SELECT path, doc_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS a FROM parts))"""

# Split tokens with their position; the first occurrence per line of each stop word is dropped.
_TOKENS = """toks AS (
  SELECT path, doc_id, line_no, unnest(range(1, len(t) + 1)) AS pos, unnest(t) AS token
  FROM (SELECT path, doc_id, line_no, list_transform(regexp_extract_all(line, '[A-Za-z0-9]+'), lambda x: lower(x)) AS t
        FROM lines)),
marked AS (
  SELECT *, (token IN (SELECT word FROM stop)
             AND row_number() OVER (PARTITION BY path, line_no, token ORDER BY pos) = 1) AS dropped
  FROM toks),
kept AS (
  SELECT path, doc_id, line_no, row_number() OVER (PARTITION BY path, line_no ORDER BY pos) AS token_no, token
  FROM marked WHERE NOT dropped),
split_counts AS (SELECT doc_id, token AS term, count(*) AS n FROM kept GROUP BY doc_id, token)"""

_SQUASH = r"""pieces AS (
  SELECT doc_id, unnest(list_transform(
           regexp_extract_all(content, '[^\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Zs}\p{Zl}\p{Zp}]+'),
           lambda x: regexp_replace(lower(x), '[^a-z0-9|]', '', 'g'))) AS term
  FROM cur),
squash_counts AS (SELECT doc_id, term, count(*) AS n FROM pieces GROUP BY doc_id, term)"""

_LENGTHS = """lengths AS (
  SELECT d.doc_id, d.n_files, coalesce(s.l, 0) AS len_split, coalesce(q.l, 0) AS len_squash
  FROM (SELECT doc_id, count(*) AS n_files FROM cur GROUP BY doc_id) d
  LEFT JOIN (SELECT doc_id, sum(n) AS l FROM split_counts GROUP BY doc_id) s USING (doc_id)
  LEFT JOIN (SELECT doc_id, sum(n) AS l FROM squash_counts GROUP BY doc_id) q USING (doc_id))"""


def _vocab(counts: str, score: str, name: str = "vocab") -> str:
    return f"""{name} AS (
  SELECT term, score, row_number() OVER (ORDER BY score DESC, term) AS rank
  FROM (SELECT term, {score}(n) AS score FROM {counts}
        WHERE term NOT IN (SELECT word FROM stop) AND NOT regexp_full_match(term, '[0-9]+')
        GROUP BY term)
  QUALIFY rank <= 1000)"""


_FILE_VOCAB = """file_vocab AS (
  SELECT DISTINCT string_split(line, '''')[2] AS term FROM vocab_lines WHERE contains(line, ''''))"""

_TF = """doc_len AS (SELECT doc_id, sum(n) AS doc_len FROM split_counts GROUP BY doc_id),
tf AS (
  SELECT c.term, c.doc_id, c.n, d.doc_len, c.n / d.doc_len AS weight
  FROM split_counts c JOIN doc_len d USING (doc_id)
  WHERE c.term IN (SELECT term FROM file_vocab))"""


def _pairs(postings: str, name: str = "pairs") -> str:
    return f"""{name} AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_shared,
         sum(a.n * b.n) / (any_value(a.doc_len) * any_value(b.doc_len)) AS similarity
  FROM {postings} a JOIN {postings} b ON a.term = b.term AND a.doc_id < b.doc_id
  GROUP BY a.doc_id, b.doc_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_BASE = (_CURRENT, _STOP, _LINES, _TOKENS)

CORPUS_LATEST_VERSIONS_SQL = _with(_CURRENT) + """
SELECT path, doc_id, timezone('UTC', modified_at) AS modified_at, content, n_deliveries::BIGINT AS n_deliveries FROM cur
"""

CORPUS_FILE_SCAN_SQL = _with(_CURRENT) + "SELECT path, doc_id, content FROM cur"

BASE_NAME_COLLISIONS_SQL = _with(_CURRENT) + """
SELECT doc_id, count(*)::BIGINT AS n_paths, list_sort(list(path)) AS paths FROM cur
GROUP BY doc_id HAVING count(*) >= 2
"""

CORPUS_LINE_SCAN_SQL = _with(_CURRENT, _LINES) + """
SELECT path, doc_id, line_no::BIGINT AS line_no, line FROM lines
"""

TOKENS_SPLIT_SQL = _with(*_BASE) + """
SELECT path, doc_id, line_no::BIGINT AS line_no, token_no::INTEGER AS token_no, token FROM kept
"""

TERM_COUNTS_SPLIT_SQL = _with(*_BASE) + """
SELECT doc_id, term, n::BIGINT AS n FROM split_counts
"""

TERM_COUNTS_STOP_ALL_SQL = _with(*_BASE) + """
SELECT doc_id, token AS term, count(*)::BIGINT AS n FROM toks
WHERE token NOT IN (SELECT word FROM stop) GROUP BY doc_id, token
"""

TERM_COUNTS_SQUASH_SQL = _with(_CURRENT, _SQUASH) + """
SELECT doc_id, term, n::BIGINT AS n FROM squash_counts
"""

DOC_LENGTHS_SQL = _with(*_BASE, _SQUASH, _LENGTHS) + """
SELECT doc_id, n_files::BIGINT AS n_files, len_split::BIGINT AS len_split, len_squash::BIGINT AS len_squash
FROM lengths
"""

DOC_TERM_LISTS_SQL = _with(*_BASE) + """
SELECT doc_id, list(row(term, n::BIGINT) ORDER BY term) AS terms FROM split_counts GROUP BY doc_id
"""

VOCABULARY_TOP_PEAK_SQL = _with(_CURRENT, _STOP, _SQUASH, _vocab("squash_counts", "max")) + """
SELECT term, score::BIGINT AS score, rank::INTEGER AS rank FROM vocab
"""

VOCABULARY_TOP_TOTAL_SQL = _with(_CURRENT, _STOP, _SQUASH, _vocab("squash_counts", "sum")) + """
SELECT term, score::BIGINT AS score, rank::INTEGER AS rank FROM vocab
"""

VOCABULARY_TOP_SPLIT_SQL = _with(*_BASE, _vocab("split_counts", "max")) + """
SELECT term, score::BIGINT AS score, rank::INTEGER AS rank FROM vocab
"""

VOCABULARY_FILE_SCAN_SQL = _with(_FILE_VOCAB) + "SELECT term FROM file_vocab\n"

VOCABULARY_FILE_BUILD_SQL = _with(_CURRENT, _STOP, _SQUASH, _vocab("squash_counts", "max")) + """
SELECT rank::INTEGER AS rank, '(u''' || term || ''', ' || score || ')' AS line FROM vocab
"""

TF_POSTINGS_SQL = _with(*_BASE, _FILE_VOCAB, _TF) + """
SELECT term, doc_id, n::BIGINT AS n, doc_len::BIGINT AS doc_len, weight FROM tf
"""

INVERTED_INDEX_SQL = _with(*_BASE, _FILE_VOCAB, _TF) + """
SELECT term, map(list(doc_id), list(weight)) AS postings FROM tf GROUP BY term
"""

POSTING_LIST_LENGTHS_SQL = _with(*_BASE, _FILE_VOCAB, _TF) + """
SELECT term, count(*)::BIGINT AS n_docs, sum(n)::BIGINT AS total_n,
       (count(*) * (count(*) - 1) // 2)::BIGINT AS n_pairs
FROM tf GROUP BY term
"""

INDEX_POSTINGS_SQL = _with(*_BASE, _FILE_VOCAB, _TF) + """
SELECT term, doc_id, weight FROM tf
"""

INDEX_TEXT_POSTINGS_SQL = _with(*_BASE, _FILE_VOCAB, _TF) + r"""
SELECT term, doc_id, weight FROM tf
WHERE NOT regexp_matches(doc_id, '[''\\\r\n\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]')
"""

PAIR_SIMILARITY_SQL = _with(*_BASE, _FILE_VOCAB, _TF, _pairs("tf")) + """
SELECT doc_a, doc_b, n_shared::BIGINT AS n_shared, similarity FROM pairs
"""

TOP_MATCH_PER_DOCUMENT_SQL = _with(*_BASE, _FILE_VOCAB, _TF, _pairs("tf")) + """,
both_ways AS (SELECT doc_a AS doc_id, doc_b AS match_id, similarity FROM pairs
              UNION ALL SELECT doc_b, doc_a, similarity FROM pairs)
SELECT doc_id, match_id, similarity FROM both_ways
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, match_id) = 1
"""

_SPLIT_VOCAB_TF = """split_tf AS (
  SELECT c.term, c.doc_id, c.n, d.doc_len
  FROM split_counts c JOIN (SELECT doc_id, sum(n) AS doc_len FROM split_counts GROUP BY doc_id) d USING (doc_id)
  WHERE c.term IN (SELECT term FROM vocab))"""

_TOP10 = """
SELECT row_number() OVER (ORDER BY similarity DESC, doc_a, doc_b)::INTEGER AS rank, doc_a, doc_b, similarity
FROM pairs ORDER BY similarity DESC, doc_a, doc_b LIMIT 10
"""

TOP_SIMILAR_PAIRS_SQL = _with(*_BASE, _vocab("split_counts", "max"), _SPLIT_VOCAB_TF, _pairs("split_tf")) + _TOP10

_ENGLISH_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH)

TOP_SIMILAR_PAIRS_DOCUMENTS_SQL = _with(
    "cur AS (SELECT doc_id AS path, doc_id, text AS content FROM documents)",
    f"stop AS (SELECT unnest([{_ENGLISH_LIST}]) AS word)",
    _LINES, _TOKENS, _vocab("split_counts", "max"), _SPLIT_VOCAB_TF, _pairs("split_tf")) + _TOP10

_SQUASH_VOCAB_POSTINGS = """squash_tf AS (
  SELECT c.term, c.doc_id, c.n, l.len_squash AS doc_len
  FROM squash_counts c JOIN lengths l USING (doc_id)
  WHERE c.term IN (SELECT term FROM vocab))"""

_SQUASH_BASE = (*_BASE, _SQUASH, _LENGTHS, _vocab("squash_counts", "max"), _SQUASH_VOCAB_POSTINGS)

PAIR_SIMILARITY_SQUASH_SQL = _with(*_SQUASH_BASE, _pairs("squash_tf")) + """
SELECT doc_a, doc_b, n_shared::BIGINT AS n_shared, similarity FROM pairs
"""

DENSE_INDEX_SQL = _with(*_SQUASH_BASE) + """
SELECT l.doc_id, v.term, v.rank::INTEGER AS rank,
       CASE WHEN c.n > 0 AND l.len_squash > 0 THEN c.n / l.len_squash ELSE 0.0 END AS weight
FROM lengths l CROSS JOIN vocab v LEFT JOIN squash_counts c ON c.doc_id = l.doc_id AND c.term = v.term
"""

_DENSE = """dots AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.n * b.n) AS dot
  FROM squash_tf a JOIN squash_tf b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY 1, 2),
dense AS (
  SELECT x.doc_id AS doc_a, y.doc_id AS doc_b,
         CASE WHEN d.dot IS NULL OR x.len_squash = 0 OR y.len_squash = 0 THEN 0.0
              ELSE d.dot / (x.len_squash * y.len_squash) END AS similarity
  FROM lengths x JOIN lengths y ON x.doc_id <> y.doc_id
  LEFT JOIN dots d ON d.doc_a = x.doc_id AND d.doc_b = y.doc_id)"""

DENSE_SIMILARITY_SQL = _with(*_SQUASH_BASE, _DENSE) + "SELECT doc_a, doc_b, similarity FROM dense\n"

SIMILARITY_ROWS_SQL = _with(*_SQUASH_BASE, _DENSE) + """
SELECT doc_a AS doc_id, list(similarity ORDER BY doc_b) AS scores FROM dense GROUP BY doc_a
"""

CORPUS_SIMILARITY_REPORT_SQL = _with(*_SQUASH_BASE, _DENSE) + """,
ranked AS (SELECT similarity, row_number() OVER (ORDER BY similarity DESC) AS pos FROM dense)
SELECT doc_a, doc_b, similarity FROM dense
WHERE doc_a < doc_b AND similarity IN (SELECT similarity FROM ranked WHERE (pos - 1) % 10 = 0)
"""

APPROX_TOP_TERMS_SQL = _with(*_BASE) + """
SELECT term, sum(n)::BIGINT AS est_count FROM split_counts GROUP BY term
HAVING sum(n) >= 0.001 * (SELECT sum(n) FROM split_counts)
"""

APPROX_TOP_SIMILAR_PAIRS_SQL = _with(*_BASE, _FILE_VOCAB, _TF, _pairs("tf")) + """
SELECT doc_a, doc_b, similarity AS est_similarity FROM pairs
ORDER BY similarity DESC, doc_a, doc_b LIMIT 100
"""

TOP_SIMILAR_PAIRS_SQUASH_SQL = _with(*_SQUASH_BASE, _pairs("squash_tf")) + _TOP10

DENSE_SORTED_SCORES_SQL = _with(*_SQUASH_BASE, _DENSE) + """
SELECT row_number() OVER (ORDER BY similarity, doc_a, doc_b)::BIGINT AS position, doc_a, doc_b, similarity
FROM dense
"""

TOP_PARTNERS_PER_DOCUMENT_SQL = _with(*_BASE, _FILE_VOCAB, _TF, _pairs("tf")) + """,
both_ways AS (SELECT doc_a AS doc_id, doc_b AS match_id, similarity FROM pairs
              UNION ALL SELECT doc_b, doc_a, similarity FROM pairs)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, match_id)::INTEGER AS rank,
       match_id, similarity
FROM both_ways
QUALIFY rank <= 3
"""

# Each document's ten terms of highest term frequency times ln(documents / documents with the term).
DOCUMENT_KEYWORDS_SQL = "WITH counts AS (" + TERM_COUNTS_SPLIT_SQL + """),
total AS (SELECT count(DISTINCT regexp_extract(path, '[^/]*$')) AS n_docs FROM corpus_files),
lengths AS (SELECT doc_id, sum(n) AS len FROM counts GROUP BY doc_id),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
scored AS (
  SELECT doc_id, term, round(n / len * ln(n_docs / df), 12) AS score
  FROM counts JOIN lengths USING (doc_id) JOIN dfs USING (term), total
  WHERE NOT regexp_full_match(term, '[0-9]+') AND term NOT IN (SELECT word FROM stop_words))
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term)::INT AS rank, term, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
