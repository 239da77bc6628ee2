"""DuckDB SQL fragments that restate the series semantics independently.

They back the reference SQL constants next to each job: the tests run that SQL
with DuckDB over the same Parquet tables (registered as views under their
table names) and compare it with the Spark result.  Times are returned as UTC
``TIMESTAMP`` values.
"""

# Distinct posts with their UTC event time (null when created_at does not parse).
POSTS_CTE = r"""
posts AS (
  SELECT id, text, created_at, received_at, "user" AS usr, lang, coordinates,
         CASE WHEN regexp_matches(created_at, '(?i)^(mon|tue|wed|thu|fri|sat|sun) ')
              THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))
         END AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS copy_no FROM tweets)
  WHERE copy_no = 1
)"""

# Lexicon score of every distinct post (0 for null text).
SCORES_CTE = r"""
tokens AS (
  SELECT id, unnest(string_split_regex(lower(text), '[^a-z_]+')) AS tok FROM posts
),
scores AS (
  SELECT p.id, CAST(coalesce(sum(w.weight), 0) AS BIGINT) AS score
  FROM posts p
  LEFT JOIN tokens t ON t.id = p.id
  LEFT JOIN sentiment_words w ON w.word = t.tok
  GROUP BY p.id
)"""

# One row per cashtag occurrence of a timed post, with the post's score.
MENTIONS_CTE = r"""
mentions AS (
  SELECT p.id, p.ts, p.received_at, unnest(regexp_extract_all(p.text, '\$([A-Z]+)', 1)) AS ticker, s.score
  FROM posts p JOIN scores s ON s.id = p.id
  WHERE p.ts IS NOT NULL
)"""

SERIES_BASE = "WITH " + ",".join([POSTS_CTE, SCORES_CTE, MENTIONS_CTE])


def series_cte(unit: str, name: str = "series", where: str = "TRUE") -> str:
    """A CTE with the series at one date_trunc unit over mentions matching ``where``."""
    return f"""
{name} AS (
  SELECT ticker, date_trunc('{unit}', ts) AS bucket_start,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(score) AS BIGINT) AS sentiment
  FROM mentions WHERE {where} GROUP BY 1, 2
)"""


def grain_series_select(units: list[str]) -> str:
    """UNION ALL of the series at each unit, with a ``grain`` column."""
    return "\nUNION ALL\n".join(
        f"SELECT '{u}' AS grain, ticker, date_trunc('{u}', ts) AS bucket_start, "
        "CAST(count(*) AS BIGINT) AS frequency, CAST(sum(score) AS BIGINT) AS sentiment "
        "FROM mentions GROUP BY 2, 3"
        for u in units
    )


HOURLY_SERIES_BASE = SERIES_BASE + "," + series_cte("hour")
MINUTE_SERIES_BASE = SERIES_BASE + "," + series_cte("minute")
