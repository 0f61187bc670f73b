"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the dataset tables registered as views
under their own names.  The tests run them with DuckDB and compare with the
Spark jobs row for row; they are a second, independent statement of the
semantics, not a code path of the library.
"""

from __future__ import annotations

# Kept Hebrew tokens of each corpus record: split on the five separators,
# strip U+0000-U+0020 at both ends, keep whole-Hebrew-letter tokens not in the stop list.
_HEBREW_RECORDS = r"""
stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
recs AS (
  SELECT record_id,
         list_filter(
           list_transform(regexp_split_to_array(text, '[ \t\n\r\f]+'),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: regexp_full_match(x, '[\x{05D0}-\x{05EA}]+')
                AND NOT list_contains(stop.words, x)) AS t
  FROM ngram_records, stop WHERE text IS NOT NULL)"""

_RAW_TOKENS = r"""
raw AS (
  SELECT record_id,
         list_filter(
           list_transform(regexp_split_to_array(text, '[ \t\n\r\f]+'),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: x <> '') AS t
  FROM ngram_records WHERE text IS NOT NULL),
toks AS (SELECT record_id, unnest(range(1, len(t) + 1)) AS pos, t FROM raw),
tok AS (SELECT record_id, CAST(pos AS INTEGER) AS pos, t[pos] AS token FROM toks)"""

_GRAMS = r"""
pos AS (SELECT unnest(range(1, len(t) + 1)) AS i, t FROM recs),
grams AS (
  SELECT 1 AS n, t[i] AS w1, NULL AS w2, NULL AS w3 FROM pos
  UNION ALL SELECT 2, t[i], t[i + 1], NULL FROM pos WHERE i + 1 <= len(t)
  UNION ALL SELECT 3, t[i], t[i + 1], t[i + 2] FROM pos WHERE i + 2 <= len(t)),
counts AS (
  SELECT CAST(n AS INTEGER) AS n, w1, w2, w3, CAST(count(*) AS BIGINT) AS cnt FROM grams GROUP BY ALL
  UNION ALL
  SELECT 0, NULL, NULL, NULL, CAST(coalesce(sum(len(t)), 0) AS BIGINT) FROM recs)"""

# Six features and the stored float score of every trigram of a "counts" relation.
_MODEL = r"""
uni AS (SELECT w1 AS w, cnt FROM counts WHERE n = 1),
bi AS (SELECT w1 AS a, w2 AS b, cnt FROM counts WHERE n = 2),
total AS (SELECT coalesce(sum(cnt), 0) AS c0 FROM counts WHERE n = 0),
feat AS (
  SELECT t.w1, t.w2, t.w3, u3.cnt AS n1, b23.cnt AS n2, t.cnt AS n3,
         (SELECT c0 FROM total) AS c0, u2.cnt AS c1, b12.cnt AS c2
  FROM (SELECT w1, w2, w3, cnt FROM counts WHERE n = 3) t
  JOIN uni u3 ON u3.w = t.w3 JOIN bi b23 ON b23.a = t.w2 AND b23.b = t.w3
  JOIN uni u2 ON u2.w = t.w2 JOIN bi b12 ON b12.a = t.w1 AND b12.b = t.w2),
weights AS (
  SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3 FROM feat),
scored AS (
  SELECT w1, w2, w3,
         CAST(CASE WHEN c0 = 0 OR c1 = 0 OR c2 = 0 THEN NULL ELSE
              k3 * CAST(n3 AS DOUBLE) / CAST(c2 AS DOUBLE)
              + (1 - k3) * k2 * CAST(n2 AS DOUBLE) / CAST(c1 AS DOUBLE)
              + (1 - k3) * (1 - k2) * CAST(n1 AS DOUBLE) / CAST(c0 AS DOUBLE) END AS FLOAT) AS p
  FROM weights),
model AS (
  SELECT w1, w2, w3, p,
         CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC NULLS LAST, w3) AS INTEGER) AS rank
  FROM scored)"""

_COUNT_LINES = r"""
parsed AS (
  SELECT path, line,
         regexp_full_match(line, '((?:[^ \t]+(?: [^ \t]+){0,2})?)\t([0-9]+)')
           AND TRY_CAST(regexp_extract(line, '\t([0-9]+)$', 1) AS BIGINT) IS NOT NULL AS ok,
         regexp_extract(line, '^([^\t]*)\t', 1) AS k,
         TRY_CAST(regexp_extract(line, '\t([0-9]+)$', 1) AS BIGINT) AS cnt
  FROM count_lines),
rows AS (
  SELECT path, CAST(CASE WHEN k = '' THEN 0 ELSE len(string_split(k, ' ')) END AS INTEGER) AS n,
         CASE WHEN k = '' THEN NULL ELSE string_split(k, ' ')[1] END AS w1,
         string_split(k, ' ')[2] AS w2, string_split(k, ' ')[3] AS w3, cnt
  FROM parsed WHERE ok),
merged AS (SELECT n, w1, w2, w3, CAST(sum(cnt) AS BIGINT) AS cnt FROM rows GROUP BY ALL)"""

_FEATURE_LINES = r"""
fparsed AS (
  SELECT path, line, regexp_full_match(line, '[^ \t]+ [^ \t]+ [^ \t]+\t-?[0-9]+( -?[0-9]+){5}') AS ok,
         string_split(split_part(line, chr(9), 1), ' ') AS k, string_split(split_part(line, chr(9), 2), ' ') AS v
  FROM feature_lines),
frows AS (
  SELECT path, k[1] AS w1, k[2] AS w2, k[3] AS w3,
         TRY_CAST(v[1] AS BIGINT) AS n1, TRY_CAST(v[2] AS BIGINT) AS n2, TRY_CAST(v[3] AS BIGINT) AS n3,
         TRY_CAST(v[4] AS BIGINT) AS c0, TRY_CAST(v[5] AS BIGINT) AS c1, TRY_CAST(v[6] AS BIGINT) AS c2
  FROM fparsed WHERE ok),
fmerged AS (
  SELECT w1, w2, w3, CAST(sum(n1) AS BIGINT) AS n1, CAST(sum(n2) AS BIGINT) AS n2, CAST(sum(n3) AS BIGINT) AS n3,
         CAST(sum(c0) AS BIGINT) AS c0, CAST(sum(c1) AS BIGINT) AS c1, CAST(sum(c2) AS BIGINT) AS c2
  FROM frows GROUP BY ALL)"""

CORPUS_NGRAM_COUNTS_SQL = f"WITH {_HEBREW_RECORDS}, {_GRAMS}\nSELECT * FROM counts"
UNIGRAM_COUNTS_SQL = f"WITH {_HEBREW_RECORDS}, {_GRAMS}\nSELECT w1, cnt FROM counts WHERE n = 1"
BIGRAM_COUNTS_SQL = f"WITH {_HEBREW_RECORDS}, {_GRAMS}\nSELECT w1, w2, cnt FROM counts WHERE n = 2"
TRIGRAM_COUNTS_SQL = f"WITH {_HEBREW_RECORDS}, {_GRAMS}\nSELECT w1, w2, w3, cnt FROM counts WHERE n = 3"
TOTAL_TOKENS_SQL = f"WITH {_HEBREW_RECORDS}\nSELECT CAST(coalesce(sum(len(t)), 0) AS BIGINT) AS c0 FROM recs"
NGRAM_ORDER_SUMMARY_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}
SELECT o.n, CAST(count(c.cnt) AS BIGINT) AS "distinct", CAST(coalesce(sum(c.cnt), 0) AS BIGINT) AS occurrences
FROM (SELECT CAST(unnest([1, 2, 3]) AS INTEGER) AS n) o LEFT JOIN counts c ON c.n = o.n GROUP BY o.n"""
BUILD_PREDICTION_TABLE_SQL = f"WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}\nSELECT * FROM model"
TOP_K_NEXT_WORDS_SQL = f"WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}\nSELECT * FROM model WHERE rank <= 3"
CONTEXT_SCORE_SUMS_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}
SELECT w1, w2, CAST(count(*) AS BIGINT) AS candidates, sum(CAST(p AS DOUBLE)) AS p_sum, max(p) AS p_max
FROM scored GROUP BY w1, w2"""
EXTRACT_NGRAMS_SQL = f"""WITH {_HEBREW_RECORDS},
pos AS (SELECT record_id, unnest(range(1, len(t) + 1)) AS i, t FROM recs)
SELECT record_id, 1 AS n, CAST(i AS INTEGER) AS start, t[i] AS w1, NULL AS w2, NULL AS w3 FROM pos
UNION ALL SELECT record_id, 2, CAST(i AS INTEGER), t[i], t[i + 1], NULL FROM pos WHERE i + 1 <= len(t)
UNION ALL SELECT record_id, 3, CAST(i AS INTEGER), t[i], t[i + 1], t[i + 2] FROM pos WHERE i + 2 <= len(t)"""
PREDECESSOR_WORDS_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS},
r AS (SELECT w2 AS w, w1 AS prev, cnt,
             CAST(row_number() OVER (PARTITION BY w2 ORDER BY cnt DESC, w1) AS INTEGER) AS rank
      FROM counts WHERE n = 2)
SELECT * FROM r WHERE rank <= 3"""

TOKENIZE_RECORDS_SQL = f"WITH {_RAW_TOKENS}\nSELECT record_id, pos, token FROM tok"
FILTER_SCRIPT_TOKENS_SQL = (f"WITH {_RAW_TOKENS}\nSELECT record_id, pos, token FROM tok "
                            r"WHERE regexp_full_match(token, '[\x{05D0}-\x{05EA}]+')")
REMOVE_STOP_WORDS_SQL = (f"WITH {_RAW_TOKENS}\nSELECT record_id, pos, token FROM tok "
                         r"WHERE regexp_full_match(token, '[\x{05D0}-\x{05EA}]+') "
                         "AND token NOT IN (SELECT word FROM stop_words)")
TOKEN_FILTER_AUDIT_SQL = f"""WITH {_RAW_TOKENS},
o AS (SELECT CASE WHEN NOT regexp_full_match(token, '[\\x{{05D0}}-\\x{{05EA}}]+') THEN 'not_script'
                  WHEN token IN (SELECT word FROM stop_words) THEN 'stop_word' ELSE 'kept' END AS outcome, token
      FROM tok)
SELECT k.outcome, CAST(count(o.token) AS BIGINT) AS tokens, CAST(count(DISTINCT o.token) AS BIGINT) AS distinct_tokens
FROM (SELECT unnest(['not_script', 'stop_word', 'kept']) AS outcome) k LEFT JOIN o ON o.outcome = k.outcome
GROUP BY k.outcome"""
STOP_WORD_FREQUENCIES_SQL = f"""WITH {_RAW_TOKENS}
SELECT s.word, CAST(count(tok.token) AS BIGINT) AS occurrences
FROM stop_words s LEFT JOIN tok ON tok.token = s.word GROUP BY s.word"""
REJECTED_TOKEN_FREQUENCIES_SQL = f"""WITH {_RAW_TOKENS}
SELECT token, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT record_id) AS BIGINT) AS records
FROM tok WHERE NOT regexp_full_match(token, '[\\x{{05D0}}-\\x{{05EA}}]+') GROUP BY token"""
DEDUP_CORPUS_RECORDS_SQL = """SELECT min(record_id) AS record_id, text FROM ngram_records
WHERE text IS NOT NULL GROUP BY text"""

READ_COUNTS_TSV_SQL = f"WITH {_COUNT_LINES}\nSELECT path, n, w1, w2, w3, cnt FROM rows"
SELECT_NGRAM_ORDER_SQL = f"WITH {_COUNT_LINES}\nSELECT path, w1, w2, w3, cnt FROM rows WHERE n = 3"
MERGE_SHARD_COUNTS_SQL = f"WITH {_COUNT_LINES}\nSELECT * FROM merged"
UPSERT_SHARD_COUNTS_SQL = MERGE_SHARD_COUNTS_SQL
INDEX_BY_LAST_WORD_SQL = f"""WITH {_COUNT_LINES}
SELECT concat_ws(' ', w3, w2, w1) AS rkey, coalesce(w3, w2, w1) AS last_word, n, cnt FROM merged WHERE n >= 1"""
INDEX_BY_MIDDLE_WORD_SQL = f"""WITH {_COUNT_LINES}
SELECT concat_ws(' ', w2, w1, w3) AS mkey, n, cnt FROM merged WHERE n >= 1"""
COUNT_FILE_NUMERATORS_SQL = f"""WITH {_COUNT_LINES}
SELECT t.w1, t.w2, t.w3, u.cnt AS n1, b.cnt AS n2, t.cnt AS n3
FROM merged t JOIN merged u ON u.n = 1 AND u.w1 = t.w3 JOIN merged b ON b.n = 2 AND b.w1 = t.w2 AND b.w2 = t.w3
WHERE t.n = 3"""
COUNT_FILE_DENOMINATORS_SQL = f"""WITH {_COUNT_LINES}
SELECT t.w1, t.w2, t.w3, (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM merged WHERE n = 0) AS c0,
       u.cnt AS c1, b.cnt AS c2
FROM merged t JOIN merged u ON u.n = 1 AND u.w1 = t.w2 JOIN merged b ON b.n = 2 AND b.w1 = t.w1 AND b.w2 = t.w2
WHERE t.n = 3"""
MODEL_FROM_COUNT_FILES_SQL = f"WITH {_COUNT_LINES}, counts AS (SELECT * FROM merged), {_MODEL}\nSELECT * FROM model"
COUNT_SHARD_TOTAL_CHECK_SQL = f"""WITH {_COUNT_LINES}
SELECT regexp_replace(path, '/part-[^/]*$', '') AS shard, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS malformed,
       CAST(sum(CASE WHEN ok AND k = '' THEN cnt END) AS BIGINT) AS total,
       CAST(coalesce(sum(CASE WHEN ok AND k <> '' AND NOT contains(k, ' ') THEN cnt END), 0) AS BIGINT) AS unigram_sum,
       coalesce(sum(CASE WHEN ok AND k = '' THEN cnt END)
                = coalesce(sum(CASE WHEN ok AND k <> '' AND NOT contains(k, ' ') THEN cnt END), 0), FALSE) AS consistent
FROM parsed GROUP BY 1"""

READ_FEATURES_TSV_SQL = f"""WITH {_FEATURE_LINES}
SELECT path, CASE WHEN string_split(path, '/')[-2] IN ('numerators', 'denominators') THEN string_split(path, '/')[-2] END
         AS side, w1, w2, w3, n1, n2, n3, c0, c1, c2 FROM frows"""
MERGE_FEATURE_FILES_SQL = f"WITH {_FEATURE_LINES}\nSELECT * FROM fmerged"
INTERPOLATION_WEIGHTS_SQL = f"""WITH {_FEATURE_LINES}
SELECT w1, w2, w3, n2, n3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3
FROM fmerged"""
SCORE_FEATURE_FILES_SQL = f"""WITH {_FEATURE_LINES},
w AS (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3 FROM fmerged)
SELECT w1, w2, w3, n1, n2, n3, c0, c1, c2,
       CAST(CASE WHEN c0 = 0 OR c1 = 0 OR c2 = 0 THEN NULL ELSE
            k3 * CAST(n3 AS DOUBLE) / CAST(c2 AS DOUBLE) + (1 - k3) * k2 * CAST(n2 AS DOUBLE) / CAST(c1 AS DOUBLE)
            + (1 - k3) * (1 - k2) * CAST(n1 AS DOUBLE) / CAST(c0 AS DOUBLE) END AS FLOAT) AS p
FROM w"""
FEATURE_DEFECT_REPORT_SQL = f"""WITH {_FEATURE_LINES},
d AS (SELECT *, CASE WHEN c0 = 0 AND c1 = 0 AND c2 = 0 THEN 'no_denominator'
                     WHEN n1 = 0 AND n2 = 0 AND n3 = 0 THEN 'no_numerator'
                     WHEN c0 = 0 THEN 'zero_total'
                     WHEN c1 = 0 OR c2 = 0 THEN 'zero_divisor'
                     WHEN NOT (n3 <= n2 AND n2 <= n1 AND n1 <= c0 AND n3 <= c2 AND c2 <= c1) THEN 'inconsistent'
                END AS defect FROM fmerged)
SELECT w1, w2, w3, defect, n1, n2, n3, c0, c1, c2 FROM d WHERE defect IS NOT NULL"""

_MODEL_LINES = r"""
mrows AS (
  SELECT path, string_split(split_part(line, chr(9), 1), ' ') AS k, split_part(line, chr(9), 2) AS s
  FROM model_lines WHERE regexp_full_match(line, '[^ \t]+ [^ \t]+ [^ \t]+\t[^\t]*')),
mtyped AS (
  SELECT path, k[1] AS w1, k[2] AS w2, k[3] AS w3,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(s, '[+-]?Infinity') THEN TRY_CAST(s AS FLOAT) END AS p,
         regexp_full_match(s, '[+-]?NaN') AS is_nan
  FROM mrows)"""
READ_MODEL_TSV_SQL = f"""WITH {_MODEL_LINES}
SELECT path, w1, w2, w3, CASE WHEN is_nan THEN CAST('NaN' AS FLOAT) ELSE p END AS p FROM mtyped"""
ARRANGE_MODEL_FILES_SQL = f"""WITH {_MODEL_LINES}
SELECT w1, w2, w3, p,
       CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC NULLS LAST, w3) AS INTEGER) AS rank FROM mtyped"""
MODEL_FILE_VALIDATION_SQL = r"""
WITH v AS (
  SELECT path, line, split_part(line, chr(9), 1) AS k, split_part(line, chr(9), 2) AS s,
         len(string_split(line, chr(9))) - 1 AS tabs FROM model_lines)
SELECT path, line,
       CASE WHEN tabs <> 1 THEN 'no_tab'
            WHEN NOT regexp_full_match(k, '[^ \t]+ [^ \t]+ [^ \t]+') THEN 'bad_key'
            WHEN NOT (regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      OR regexp_full_match(s, '[+-]?(Infinity|NaN)')) THEN 'bad_score'
            WHEN regexp_full_match(s, '[+-]?(Infinity|NaN)') THEN 'not_finite'
            WHEN TRY_CAST(s AS DOUBLE) < 0 OR TRY_CAST(s AS DOUBLE) > 1 THEN 'out_of_range' END AS reason
FROM v WHERE reason IS NOT NULL"""

_DOCUMENT_RECORDS = r"""
lines AS (SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS text FROM documents),
recs AS (
  SELECT list_filter(
           list_transform(regexp_split_to_array(text, '[ \t\n\r\f]+'),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: regexp_full_match(x, '\p{L}+')
                AND NOT list_contains(['the', 'of', 'and', 'de', 'la', 'le', 'der', 'die', 'und', 'el', 'que'], x)) AS t
  FROM lines)"""
DOCUMENTS_NGRAM_COUNTS_SQL = f"WITH {_DOCUMENT_RECORDS}, {_GRAMS}\nSELECT * FROM counts"
DOCUMENTS_PREDICTION_TABLE_SQL = f"WITH {_DOCUMENT_RECORDS}, {_GRAMS}, {_MODEL}\nSELECT * FROM model"

_TEXT_LINE_RECORDS = r"""
stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
recs AS (
  SELECT file_name, "offset",
         list_filter(
           list_transform(regexp_split_to_array(line, '[ \t\n\r\f]+'),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: regexp_full_match(x, '[\x{05D0}-\x{05EA}]+')
                AND NOT list_contains(stop.words, x)) AS t
  FROM text_lines, stop WHERE line IS NOT NULL)"""
TEXT_LINES_PREDICTION_TABLE_SQL = f"WITH {_TEXT_LINE_RECORDS}, {_GRAMS}, {_MODEL}\nSELECT * FROM model"

# Five-field records weighted by match_count; tokens from the n-gram field only.
_WEIGHTED = r"""
stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
wrecs AS (
  SELECT CAST(split_part(text, chr(9), 2) AS INTEGER) // 10 * 10 AS decade, TRY_CAST(split_part(text, chr(9), 3) AS BIGINT) AS w,
         list_filter(
           list_transform(regexp_split_to_array(split_part(text, chr(9), 1), '[ \t\n\r\f]+'),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: regexp_full_match(x, '[\x{05D0}-\x{05EA}]+') AND NOT list_contains(stop.words, x)) AS t
  FROM ngram_records, stop
  WHERE regexp_full_match(text, '[^\t]*\t[0-9]{4}\t[0-9]+\t[0-9]+\t[0-9]+')
    AND TRY_CAST(split_part(text, chr(9), 3) AS BIGINT) IS NOT NULL),
wpos AS (SELECT unnest(range(1, len(t) + 1)) AS i, t, w FROM wrecs),
wgrams AS (
  SELECT 1 AS n, t[i] AS w1, NULL AS w2, NULL AS w3, w FROM wpos
  UNION ALL SELECT 2, t[i], t[i + 1], NULL, w FROM wpos WHERE i + 1 <= len(t)
  UNION ALL SELECT 3, t[i], t[i + 1], t[i + 2], w FROM wpos WHERE i + 2 <= len(t)),
counts AS (
  SELECT CAST(n AS INTEGER) AS n, w1, w2, w3, CAST(sum(w) AS BIGINT) AS cnt FROM wgrams GROUP BY ALL
  UNION ALL
  SELECT 0, NULL, NULL, NULL, CAST(coalesce(sum(len(t) * w), 0) AS BIGINT) FROM wrecs)"""
WEIGHTED_NGRAM_COUNTS_SQL = f"WITH {_WEIGHTED}\nSELECT * FROM counts"
WEIGHTED_PREDICTION_TABLE_SQL = f"""WITH {_WEIGHTED.replace("counts AS", "all_counts AS")},
counts AS (SELECT * FROM all_counts WHERE n = 0 OR cnt > 0), {_MODEL}
SELECT * FROM model"""

CORPUS_RECORD_VALIDATION_SQL = r"""
WITH f AS (
  SELECT record_id, string_split(text, chr(9)) AS p FROM ngram_records
  WHERE regexp_full_match(text, '[^ \t]+(?: [^ \t]+){0,2}\t[0-9]{4}\t[0-9]+\t[0-9]+\t[0-9]+'))
SELECT record_id, p[1] AS ngram, CAST(p[2] AS INTEGER) AS year, TRY_CAST(p[3] AS BIGINT) AS match_count,
       TRY_CAST(p[4] AS BIGINT) AS page_count, TRY_CAST(p[5] AS BIGINT) AS volume_count
FROM f
WHERE TRY_CAST(p[3] AS BIGINT) >= TRY_CAST(p[4] AS BIGINT) AND TRY_CAST(p[4] AS BIGINT) >= TRY_CAST(p[5] AS BIGINT)
  AND TRY_CAST(p[5] AS BIGINT) >= 1"""

COUNT_TABLE_GAPS_SQL = f"""WITH {_COUNT_LINES},
g AS (
  SELECT t.w1, t.w2, t.w3,
         NOT EXISTS (SELECT 1 FROM merged u WHERE u.n = 1 AND u.w1 = t.w2) AS missing_w2,
         NOT EXISTS (SELECT 1 FROM merged u WHERE u.n = 1 AND u.w1 = t.w3) AS missing_w3,
         NOT EXISTS (SELECT 1 FROM merged b WHERE b.n = 2 AND b.w1 = t.w1 AND b.w2 = t.w2) AS missing_w1w2,
         NOT EXISTS (SELECT 1 FROM merged b WHERE b.n = 2 AND b.w1 = t.w2 AND b.w2 = t.w3) AS missing_w2w3,
         NOT EXISTS (SELECT 1 FROM merged z WHERE z.n = 0) AS no_total
  FROM merged t WHERE t.n = 3)
SELECT * FROM g WHERE missing_w2 OR missing_w3 OR missing_w1w2 OR missing_w2w3"""

# Trigram occurrences of the held-out lines (same token rule), as a "test" relation.
_TEST_TRIGRAMS = r"""
tl AS (
  SELECT file_name, "offset",
         list_filter(
           list_transform(regexp_split_to_array(line, '[ \t\n\r\f]+'),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: regexp_full_match(x, '[\x{05D0}-\x{05EA}]+') AND NOT list_contains(stop.words, x)) AS t
  FROM text_lines, stop WHERE line IS NOT NULL),
tpos AS (SELECT unnest(range(1, len(t) + 1)) AS i, t FROM tl),
test AS (SELECT t[i] AS w1, t[i + 1] AS w2, t[i + 2] AS w3 FROM tpos WHERE i + 2 <= len(t))"""
HELD_OUT_LOG_SCORE_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}, {_TEST_TRIGRAMS}
SELECT CAST(count(*) AS BIGINT) AS test_trigrams, CAST(count(s.p) AS BIGINT) AS scored,
       avg(-ln(CAST(s.p AS DOUBLE))) AS mean_neg_log_p
FROM test LEFT JOIN scored s ON s.w1 = test.w1 AND s.w2 = test.w2 AND s.w3 = test.w3"""
HELD_OUT_TOP1_ACCURACY_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}, {_TEST_TRIGRAMS},
j AS (SELECT test.w3 AS actual, m.w3 AS top
      FROM test LEFT JOIN (SELECT w1, w2, w3 FROM model WHERE rank = 1) m ON m.w1 = test.w1 AND m.w2 = test.w2)
SELECT CAST(count(*) AS BIGINT) AS test_trigrams, CAST(count(top) AS BIGINT) AS known_contexts,
       CAST(count(*) FILTER (WHERE top = actual) AS BIGINT) AS hits,
       CASE WHEN count(top) > 0 THEN CAST(count(*) FILTER (WHERE top = actual) AS DOUBLE) / count(top) END AS accuracy
FROM j"""
LINE_END_SUGGESTIONS_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}, {_TEST_TRIGRAMS},
ends AS (SELECT file_name, "offset", t[len(t) - 1] AS w1, t[len(t)] AS w2 FROM tl WHERE len(t) >= 2)
SELECT e.file_name, e."offset", e.w1, e.w2, m.w3, m.p, m.rank
FROM ends e JOIN model m ON m.w1 = e.w1 AND m.w2 = e.w2 WHERE m.rank <= 3"""
MODEL_RELEASE_DIFF_SQL = rf"""
WITH fields AS (SELECT string_split(line, chr(9)) AS f FROM model_lines),
typed AS (
  SELECT string_split(f[1], ' ') AS w, TRY_CAST(f[2] AS DOUBLE) AS exact, TRY_CAST(f[2] AS FLOAT) AS p FROM fields
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[^ \t]+ [^ \t]+ [^ \t]+')
    AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
old AS (
  SELECT w[1] AS w1, w[2] AS w2, w[3] AS old_w3, p AS old_p FROM typed WHERE exact BETWEEN 0 AND 1
  QUALIFY row_number() OVER (PARTITION BY w[1], w[2] ORDER BY p DESC, w[3]) = 1),
new AS (SELECT w1, w2, w3 AS new_w3, p AS new_p FROM ({BUILD_PREDICTION_TABLE_SQL}) WHERE rank = 1)
SELECT w1, w2, old_w3, old_p, new_w3, new_p,
       CASE WHEN old_w3 IS NULL THEN 'new' WHEN new_w3 IS NULL THEN 'gone'
            WHEN old_w3 = new_w3 THEN 'same' ELSE 'changed' END AS change
FROM old FULL JOIN new USING (w1, w2)"""

UNSEEN_CONTEXT_SUGGESTIONS_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS},
uni AS (SELECT w1 AS w, cnt FROM counts WHERE n = 1),
unseen AS (SELECT * FROM lookup_contexts l WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.n = 3 AND c.w1 = l.w1 AND c.w2 = l.w2)),
asked AS (SELECT DISTINCT w2 FROM unseen),
feat AS (
  SELECT a.w2, u.w AS w3, u.cnt AS n1, coalesce(b.cnt, 0) AS n2, c.cnt AS c1, (SELECT cnt FROM counts WHERE n = 0) AS c0
  FROM asked a CROSS JOIN uni u LEFT JOIN uni c ON c.w = a.w2 LEFT JOIN counts b ON b.n = 2 AND b.w1 = a.w2 AND b.w2 = u.w),
weighted AS (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2 FROM feat),
scored AS (
  SELECT w2, w3, CAST(CASE WHEN n2 = 0 THEN 0 ELSE 0.5 * k2 * CAST(n2 AS DOUBLE) / CAST(c1 AS DOUBLE) END
                      + 0.5 * (1 - k2) * CAST(n1 AS DOUBLE) / CAST(c0 AS DOUBLE) AS FLOAT) AS p FROM weighted),
best AS (SELECT *, CAST(row_number() OVER (PARTITION BY w2 ORDER BY p DESC, w3) AS INTEGER) AS rank FROM scored QUALIFY rank <= 5)
SELECT u.context_id, u.w1, u.w2, b.w3, b.p, b.rank FROM unseen u JOIN best b ON b.w2 IS NOT DISTINCT FROM u.w2"""

KEYSTROKE_SAVINGS_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_MODEL}, {_TEST_TRIGRAMS},
occ AS (SELECT t.w1, t.w2, t.w3, count(*) AS occ, any_value(m.rank) AS rank
        FROM test t LEFT JOIN model m ON m.w1 = t.w1 AND m.w2 = t.w2 AND m.w3 = t.w3 GROUP BY ALL),
better AS (
  SELECT o.w1, o.w2, o.w3, l.typed, count(m.w3) AS better
  FROM (SELECT *, unnest(range(0, len(w3))) AS typed FROM occ WHERE rank IS NOT NULL) l
  JOIN occ o ON o.w1 = l.w1 AND o.w2 = l.w2 AND o.w3 = l.w3
  LEFT JOIN model m ON m.w1 = l.w1 AND m.w2 = l.w2 AND m.rank < l.rank AND left(m.w3, l.typed) = left(l.w3, l.typed)
  GROUP BY ALL),
shown AS (SELECT w1, w2, w3, min(typed) AS typed FROM better WHERE better < 3 GROUP BY ALL),
sums AS (
  SELECT CAST(coalesce(sum(occ), 0) AS BIGINT) AS test_trigrams, CAST(coalesce(sum(occ * len(w3)), 0) AS BIGINT) AS letters,
         CAST(coalesce(sum(occ * coalesce(s.typed, len(w3))), 0) AS BIGINT) AS typed
  FROM occ LEFT JOIN shown s USING (w1, w2, w3))
SELECT *, CASE WHEN letters > 0 THEN CAST(letters - typed AS DOUBLE) / letters END AS saved_share FROM sums"""

_KNESER_NEY = r"""
tri AS (SELECT w1, w2, w3, cnt FROM counts WHERE n = 3),
ends AS (SELECT w2, w3, count(*) AS a FROM tri GROUP BY ALL),
last AS (SELECT w3, count(*) AS u FROM ends GROUP BY ALL),
mid AS (SELECT w2, CAST(sum(a) AS BIGINT) AS ay, count(*) AS t FROM ends GROUP BY ALL),
ctx AS (SELECT w1, w2, CAST(sum(cnt) AS BIGINT) AS c, count(*) AS t FROM tri GROUP BY ALL),
d AS (
  SELECT coalesce((SELECT count(*) FILTER (WHERE cnt = 1) / nullif(count(*) FILTER (WHERE cnt = 1) + 2 * count(*) FILTER (WHERE cnt = 2), 0) FROM tri), 0) AS d3,
         coalesce((SELECT count(*) FILTER (WHERE a = 1) / nullif(count(*) FILTER (WHERE a = 1) + 2 * count(*) FILTER (WHERE a = 2), 0) FROM ends), 0) AS d2,
         (SELECT sum(u) FROM last) AS un),
lower_order AS (
  SELECT e.w2, e.w3, (e.a - d.d2 + d.d2 * m.t * l.u / d.un) / m.ay AS q
  FROM ends e JOIN last l USING (w3) JOIN mid m USING (w2), d),
kn AS (
  SELECT w1, w2, w3, (t.cnt - d.d3 + d.d3 * x.t * o.q) / x.c AS p, o.q, x.c, d.d3 * x.t / x.c AS g
  FROM tri t JOIN lower_order o USING (w2, w3) JOIN ctx x USING (w1, w2), d)"""
KNESER_NEY_PREDICTION_TABLE_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_KNESER_NEY},
stored AS (SELECT w1, w2, w3, CAST(p AS FLOAT) AS p FROM kn)
SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank FROM stored"""
PRUNED_PREDICTION_TABLE_SQL = f"""WITH {_HEBREW_RECORDS}, {_GRAMS}, {_KNESER_NEY},
r AS (SELECT *, 1 - sum(q) OVER (PARTITION BY w1, w2) AS r FROM kn),
v AS (SELECT *, (g * r + p) / (r + q) AS v FROM r),
judged AS (SELECT *, c * (p * ln(p / (v * q)) + CASE WHEN g * r = 0 THEN 0 ELSE g * r * ln(g / v) END) < 10 AS goes FROM v),
b AS (SELECT *, coalesce((g * r + sum(p) FILTER (WHERE goes) OVER h) / (r + sum(q) FILTER (WHERE goes) OVER h), g) AS backoff
      FROM judged WINDOW h AS (PARTITION BY w1, w2))
SELECT w1, w2, w3, CAST(p AS FLOAT) AS p, backoff FROM b WHERE NOT goes"""

MEANING_CHANGE_BY_DECADE_SQL = f"""WITH {_WEIGHTED},
tok AS (SELECT decade, w, t, unnest(range(1, len(t) + 1)) AS i FROM wrecs),
pairs AS (SELECT decade, w, t[i] AS word, i, t, unnest(range(1, len(t) + 1)) AS j FROM tok),
m AS (SELECT decade, word, t[j] AS x, CAST(sum(w) AS DOUBLE) AS m FROM pairs WHERE i <> j GROUP BY ALL HAVING sum(w) > 0),
own AS (SELECT decade, word, sum(m) AS m FROM m GROUP BY ALL),
total AS (SELECT decade, sum(m) AS m FROM own GROUP BY ALL),
v AS (
  SELECT m.decade, m.word, m.x, greatest(ln(m.m * t.m / (a.m * b.m)), 0) AS v
  FROM m JOIN own a ON a.decade = m.decade AND a.word = m.word JOIN own b ON b.decade = m.decade AND b.word = m.x
  JOIN total t ON t.decade = m.decade),
size AS (SELECT decade, word, sqrt(sum(v * v)) AS s FROM v GROUP BY ALL),
dot AS (SELECT a.decade, a.word, sum(a.v * b.v) AS d FROM v a JOIN v b ON b.decade = a.decade - 10 AND b.word = a.word AND b.x = a.x GROUP BY ALL)
SELECT a.word, a.decade, CASE WHEN a.s > 0 AND b.s > 0 THEN least(coalesce(d.d, 0) / (a.s * b.s), 1) END AS similarity
FROM size a JOIN size b ON b.decade = a.decade - 10 AND b.word = a.word LEFT JOIN dot d ON d.decade = a.decade AND d.word = a.word"""

DATE_TEXT_FILES_SQL = f"""WITH {_WEIGHTED}, {_TEST_TRIGRAMS},
used AS (SELECT decade, word, CAST(sum(w) AS BIGINT) AS n FROM (SELECT decade, w, unnest(t) AS word FROM wrecs) GROUP BY ALL HAVING sum(w) > 0),
sizes AS (SELECT decade, sum(n) + (SELECT count(DISTINCT word) FROM used) AS size FROM used GROUP BY ALL),
found AS (SELECT file_name, word FROM (SELECT file_name, unnest(t) AS word FROM tl) WHERE word IN (SELECT word FROM used)),
scored AS (
  SELECT f.file_name, s.decade, count(*) AS tokens, round(avg(ln((coalesce(u.n, 0) + 1) / s.size)), 9) AS score
  FROM found f CROSS JOIN sizes s LEFT JOIN used u ON u.decade = s.decade AND u.word = f.word GROUP BY ALL),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY score DESC, decade) = 1)
SELECT f.file_name, CAST(coalesce(b.tokens, 0) AS BIGINT) AS tokens, b.decade, b.score
FROM (SELECT DISTINCT file_name FROM text_lines) f LEFT JOIN best b USING (file_name)"""
