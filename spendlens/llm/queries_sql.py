"""DuckDB statements of what the corpus queries return, where SQL can say it. The tests hold the queries to them."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = rf"""regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# The verdicts of mined rules are beyond SQL, so this states the parts of each URL and the listed rule that fits.
URL_PARTS_AND_LISTED_RULES = f"""
    SELECT page_id, host, path,
           (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path))
            FROM (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
                 AS listed (rule_host, rule_path)
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
    FROM (SELECT page_id,
                 {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
                 regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
          FROM pages)"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item, least(len(words), 13) AS size,
               unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
        FROM items WHERE len(words) > 0),
    runs AS (
        SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM docs, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS found
        FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run, size))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

COMMON_LINE_REMOVAL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)),
    keyed AS (
        SELECT *, {_ascii_lower_sql(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
        FROM lines),
    judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""

TOP_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT coalesce(lang, 'und') AS lang,
                     unnest(string_split_regex({_ascii_lower_sql("text")}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
    sizes AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
    counts AS (
        SELECT lang, phrase, size, count(*) AS f, string_split(phrase, ' ') AS words
        FROM (SELECT lang, size,
                     unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
                         AS phrase
              FROM pieces, range(1, 5) AS lengths (size))
        GROUP BY lang, phrase, size HAVING f >= 30),
    nested AS (
        SELECT lang, array_to_string(words[first : last], ' ') AS phrase, max(f) AS longer
        FROM counts, range(1, 4) AS firsts (first), range(2, 5) AS lasts (last)
        WHERE first < last AND last <= size AND last - first + 1 < size GROUP BY ALL),
    cuts AS (SELECT *, unnest(range(1, size)) AS k FROM counts),
    scored AS (
        SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r,
               CAST(2000000 * CAST(c.f AS HUGEINT) // (head.f + rest.f) AS BIGINT) AS score
        FROM cuts c
        JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
        JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1 :]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, CAST(n AS BIGINT) AS n, score
    FROM scored JOIN sizes USING (lang) LEFT JOIN nested USING (lang, phrase)
    WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000"""
