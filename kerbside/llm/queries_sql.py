"""DuckDB SQL equivalents of some of the entry points in `queries`."""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    holders AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM holders"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT coalesce(item_id::VARCHAR, '') AS item, size,
            unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS wording
        FROM items WHERE size > 0),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    ahead AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
        FROM places),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + size)) AS hit
        FROM (SELECT *, ten[1 : size] AS wording FROM ahead, (SELECT DISTINCT size FROM windows))
        JOIN windows USING (size, wording))
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""
