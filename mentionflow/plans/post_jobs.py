"""Batch jobs that key, tokenize and score individual posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.config import configure
from mentionflow.operators import posts as post_ops
from mentionflow.plans.series_jobs import load_lexicon
from mentionflow.plans.sql_common import POSTS_CTE, SCORES_CTE
from mentionflow.sources.tables import read_table


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "tweets")


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """UTC event time of every distinct post, null when created_at does not parse."""
    return post_ops.event_times(_tweets(spark, folder))


EVENT_TIME_SQL = f"WITH {POSTS_CTE}\nSELECT id, ts FROM posts"


def bucket_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every timed post keyed at each calendar grain, with integer calendar parts."""
    return post_ops.calendar_keys(_tweets(spark, folder))


def _bucket_sql() -> str:
    parts = ["year", "month", "day", "hour", "minute", "second"]
    selects = []
    for depth, grain in enumerate(["year", "month", "day", "hour", "minute", "second"]):
        cols = [
            f"CAST({p}(date_trunc('{grain}', ts)) AS INTEGER)" if i <= depth else "CAST(NULL AS INTEGER)"
            for i, p in enumerate(parts)
        ]
        cols = [f"{c} AS {p}" for c, p in zip(cols, parts)]
        selects.append(
            f"SELECT id, '{grain}' AS grain, date_trunc('{grain}', ts) AS bucket_start, "
            + ", ".join(cols)
            + " FROM posts WHERE ts IS NOT NULL"
        )
    return f"WITH {POSTS_CTE}\n" + "\nUNION ALL\n".join(selects)


CALENDAR_KEYS_SQL = _bucket_sql()


def bucket_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Monday week start, ISO week-year and ISO week of every timed post."""
    return post_ops.iso_week_keys(_tweets(spark, folder))


ISO_WEEK_SQL = f"""WITH {POSTS_CTE}
SELECT id, date_trunc('week', ts) AS week_start, CAST(isoyear(ts) AS INTEGER) AS year,
       CAST(week(ts) AS INTEGER) AS week
FROM posts WHERE ts IS NOT NULL"""


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every cashtag occurrence of every post, with its order in the text."""
    return post_ops.cashtag_occurrences(_tweets(spark, folder))


CASHTAG_OCCURRENCES_SQL = rf"""WITH {POSTS_CTE}
SELECT id, CAST(i AS INTEGER) AS position, l[i + 1] AS ticker
FROM (SELECT id, l, unnest(range(len(l))) AS i
      FROM (SELECT id, regexp_extract_all(text, '\$([A-Z]+)', 1) AS l FROM posts WHERE text IS NOT NULL))"""


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The lower-case word tokens of every post, as the scorer sees them."""
    return post_ops.post_tokens(_tweets(spark, folder))


POST_TOKENS_SQL = f"""WITH {POSTS_CTE}
SELECT id, CAST(i AS INTEGER) AS position, l[i + 1] AS token
FROM (SELECT id, l, unnest(range(len(l))) AS i
      FROM (SELECT id, list_filter(string_split_regex(lower(text), '[^a-z_]+'), lambda x: x <> '') AS l
            FROM posts WHERE text IS NOT NULL))"""


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of every distinct post."""
    return post_ops.post_scores(_tweets(spark, folder), load_lexicon(spark, folder))


POST_SCORES_SQL = f"WITH {POSTS_CTE}, {SCORES_CTE}\nSELECT id, score FROM scores"


def label_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative hits of the ASCII, space-split, case-sensitive tokenizer."""
    return post_ops.polarity_hits(_tweets(spark, folder), load_lexicon(spark, folder))


POLARITY_HITS_SQL = f"""WITH {POSTS_CTE}
SELECT t.id, CAST(t.i AS INTEGER) AS position, t.word,
       CASE WHEN w.weight > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM (SELECT id, i, l[i + 1] AS word
      FROM (SELECT id, l, unnest(range(len(l))) AS i
            FROM (SELECT id, string_split(regexp_replace(text, '[^\\x{{01}}-\\x{{7F}}]', '', 'g'), ' ') AS l
                  FROM posts WHERE text IS NOT NULL))) t
JOIN sentiment_words w ON w.word = t.word
WHERE w.weight <> 0"""


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Author influence ratio and profile description of every post."""
    return post_ops.author_influence(_tweets(spark, folder))


AUTHOR_INFLUENCE_SQL = f"""WITH {POSTS_CTE}
SELECT id,
       CASE WHEN usr.friends_count > 10 AND usr.followers_count IS NOT NULL
            THEN CAST(usr.followers_count AS DOUBLE) / usr.friends_count ELSE 1.0 END AS influence,
       usr.description AS description
FROM posts"""


def serve_recent_posts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The newest posts with author and formatted UTC time, for the recent-posts panel."""
    return post_ops.newest_posts(_tweets(spark, folder), n)


RECENT_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT id, usr.screen_name AS "user", text, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time
FROM posts WHERE ts IS NOT NULL
ORDER BY ts DESC, id DESC LIMIT 10"""
