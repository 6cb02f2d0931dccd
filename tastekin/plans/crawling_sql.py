"""DuckDB reference queries for the crawl planning jobs that do not parse HTML."""

from tastekin.plans.extraction_sql import LISTINGS_CTES

CRAWL_START_FILMS = """
SELECT id, row_number() OVER (ORDER BY doc_no)::INT AS position, title,
    'https://films.example/subject/' || id || '/' AS url
FROM (FROM movie_docs QUALIFY doc_no = min(doc_no) OVER (PARTITION BY id))
QUALIFY position <= 500"""

DEDUPE_URL_LIST = r"""
SELECT regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS url,
    count(*) AS copies
FROM user_urls WHERE url <> '' GROUP BY ALL"""

RESUME_USER_CRAWL = f"""
SELECT url, copies - (
    SELECT count(*) FROM user_docs WHERE 'https://films.example/people/' || id || '/' = url
) AS remaining
FROM ({DEDUPE_URL_LIST}) WHERE remaining > 0"""

RESUME_MOVIE_CRAWL = f"""WITH {LISTINGS_CTES},
searches AS (
    SELECT regexp_replace(url, '[0-9]+$', '') AS search,
        min(regexp_extract(url, '[0-9]+$')::INT) FILTER (len(data) = 0) AS first_empty
    FROM listings WHERE regexp_matches(url, 'start=[0-9]{{1,9}}$') GROUP BY ALL)
(SELECT 'listing' AS kind, search || start AS url FROM searches, range(0, 2000, 20) AS r(start)
    WHERE first_empty IS NULL OR start <= first_empty
    EXCEPT SELECT 'listing', url FROM listings WHERE data IS NOT NULL)
UNION ALL
(SELECT 'film', url FROM listed ANTI JOIN movie_docs USING (id)
    WHERE id IS NOT NULL AND url IS NOT NULL
    EXCEPT SELECT 'film', url FROM movie_pages WHERE html IS NOT NULL)"""
