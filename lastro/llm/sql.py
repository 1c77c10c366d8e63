"""DuckDB SQL reference implementations of selected queries, written for clarity, not scale."""

_WORDS_CTE = r"""words AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), tokens AS (
    SELECT doc_id, len(w) AS size, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
)"""


def _word_windows_sql(width: int) -> str:
    """Build a subquery of the `width`-word `phrase` at each position `i` (`is_whole` if complete)."""
    return f"""(
    SELECT doc_id, i, i + {width - 1} <= size AS is_whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
    FROM tokens)"""


HOST_QUALITY = rf"""
WITH {_WORDS_CTE}, windows AS (
    SELECT doc_id, i FROM {_word_windows_sql(3)} WHERE is_whole
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT i + k) AS n FROM windows, range(3) AS steps(k) GROUP BY ALL
), measured AS (
    SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           nullif(trim(lower(source)), '') AS domain,
           base_failed OR 10 * n_symbols > n_words OR n_dup_lines > 10
               OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words AS failed
    FROM words LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT domain, count(*) AS n, count_if(failed) AS k FROM measured WHERE domain NOT NULL
    GROUP BY ALL
), prior AS (
    SELECT avg(k / n) AS m, avg(1 / n) AS noise,
           (var_samp(k / n) / nullif(m * (1 - m), 0) - noise) / nullif(1 - noise, 0) AS rho,
           if(rho IS NULL, 2, greatest(1 / greatest(rho, 1 / 1001) - 1, 2)) AS strength
    FROM hosts
), rates AS (
    SELECT domain, (k + m * strength) / (n + strength) AS rate FROM hosts, prior
)
SELECT * EXCLUDE (lines, failed, domain, rate),
       NOT base_failed AND coalesce(round(rate, 9) <= 0.5, true) AS kept,
       domain, rate AS host_failure_rate
FROM measured LEFT JOIN rates USING (domain)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE}, shingles AS (
    SELECT DISTINCT doc_id, phrase AS shingle FROM {_word_windows_sql(5)} WHERE is_whole OR i = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach (doc_id, peer) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON peer = links.doc_id
)
SELECT doc_id, min(peer) AS class_id, count(*) AS class_size,
       (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE}, later AS (
    SELECT doc_id, i FROM {_word_windows_sql(20)} WHERE is_whole
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, i) > 1
), removed AS (
    SELECT DISTINCT doc_id, i + k AS i FROM later, range(20) AS steps(k)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS remainder
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words)
    ANTI JOIN removed USING (doc_id, i) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, n_words - coalesce(n, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

# Expected records for the archived pages. Index columns are not included.
ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, if(payload_bytes >= 100,
                 nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM ranked
"""
