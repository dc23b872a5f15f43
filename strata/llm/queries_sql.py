"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from strata.queries.common_sql import with_ctes

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

BENCHMARK_OVERLAP = with_ctes(
    """SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
        coalesce(len(ids), 0) AS n_items,
        sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
        hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)""",
    texts=f"SELECT doc_id, {_WORDS} FROM documents",
    items=f"SELECT item_id, {_WORDS}, least(len(words), 10) AS n FROM benchmark",
    windows="""SELECT item_id, n, unnest(list_transform(range(1, len(words) - n + 2),
            lambda i: array_to_string(words[i:i + n - 1], ' '))) AS passage
        FROM items WHERE n > 0""",
    ahead="""SELECT doc_id, first, list(word) OVER (PARTITION BY doc_id ORDER BY first
            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first
            FROM texts)""",
    passages="""SELECT doc_id, first, array_to_string(words[:n], ' ') AS passage
        FROM ahead, (SELECT DISTINCT n FROM windows)""",
    hits="""SELECT doc_id, count(DISTINCT word) AS hit,
            list(DISTINCT item_id::VARCHAR) FILTER (item_id IS NOT NULL) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(first, first + n)) AS word
            FROM passages JOIN windows USING (passage))
        GROUP BY doc_id""",
)

DEDUPLICATED_LINES = with_ctes(
    """SELECT doc_id,
        if(count(line) = 0, NULL,
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')) AS text,
        count(line) AS n_lines, count(gone) AS n_removed
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id""",
    lines="""SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)""",
    windows="""SELECT doc_id, place,
            line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS run
        FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)""",
    later=r"""FROM windows WHERE regexp_matches(run, '[^ \t-\r]')
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1""",
    covered="""SELECT DISTINCT doc_id, unnest(range(place, place + 3)) AS place, true AS gone
        FROM later""",
)
