"""Analytics queries over the stored result tables: trends, per-day
rankings, word and hashtag statistics, the hashtag graph and approximate
aggregates. Each takes a SparkSession and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import approx as X
from moodwire.operators import graph as G
from moodwire.operators import textstats as S
from moodwire.operators import trends as TR
from moodwire.sources.tables import read_table, spread


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sentiments rows, spread over all cores for per-row text work."""
    return spread(read_table(spark, tables_dir, "sentiments"))


def top_hashtags_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return TR.top_per_day(_t(spark, tables_dir, "hashtags"), "hashtag", k)


def top_terms_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return TR.top_per_day(_t(spark, tables_dir, "terms"), "term", k)


def hourly_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.hourly_key_counts(_t(spark, tables_dir, "hashtags"), "hashtag")


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trending(TR.hourly_key_counts(_t(spark, tables_dir, "hashtags"), "hashtag"), "hashtag")


def emerging_terms_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.emerging(_t(spark, tables_dir, "terms"), "term")


def sentiment_share_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.sentiment_share_hourly(_t(spark, tables_dir, "sentiments"))


def daily_sentiment_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.daily_sentiment_index(_t(spark, tables_dir, "sentiments"))


def negative_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.negative_spikes(TR.sentiment_share_hourly(_t(spark, tables_dir, "sentiments")))


def hashtag_sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.hashtag_sentiment_mix(_messages(spark, tables_dir))


def hashtag_sentiment_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.hashtag_sentiment_trend_daily(_t(spark, tables_dir, "hashtags"), _messages(spark, tables_dir))


def topic_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.topic_sentiment_daily(_messages(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hashtag_cooccurrence(_messages(spark, tables_dir))


def top_bigrams(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return S.top_bigrams(_messages(spark, tables_dir), k)


def term_negativity_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.term_negativity_lift(_messages(spark, tables_dir))


def lexicon_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lexicon_coverage_daily(_messages(spark, tables_dir), _t(spark, tables_dir, "lexicon"))


def hashtag_components(spark: SparkSession, tables_dir: str, min_n: int = 3) -> DataFrame:
    """Connected components of hashtags co-occurring in at least `min_n`
    messages, with each component's size."""
    edges = S.hashtag_cooccurrence(_messages(spark, tables_dir)).where(F.col("n") >= min_n)
    comp = G.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")


def hashtag_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = S.hashtag_cooccurrence(_messages(spark, tables_dir))
    return G.pagerank(edges).select(F.col("node").alias("hashtag"), "rank")


def approx_distinct_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_hashtags_daily(_t(spark, tables_dir, "hashtags"))


def approx_distinct_statuses_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_statuses_hourly(_t(spark, tables_dir, "sentiments"))


def approx_heavy_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.heavy_hitters(_t(spark, tables_dir, "terms"), "term")


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_delay_quantiles(_t(spark, tables_dir, "sentiments"))


# Reference SQL (DuckDB) for queries above, used by the tests. Days and hours
# are computed from epoch microseconds, independent of the session time zone.

_DAY = "DATE '1970-01-01' + CAST(epoch_us(status_time) // 86400000000 AS INTEGER)"
_HOUR = "to_timestamp((epoch_us(status_time) // 3600000000) * 3600)"
_LABELLED = "(SELECT *, lower(sentiment) AS label FROM sentiments WHERE lower(sentiment) IN ('positive', 'negative', 'neutral'))"


def _top_per_day_sql(table: str, key: str, k: int) -> str:
    return f"""
WITH c AS (SELECT {_DAY} AS day, lower({key}) AS {key}, count(*) AS freq
           FROM {table} WHERE {key} IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, sum(freq) AS total FROM c GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY freq DESC, {key}) AS rank FROM c)
SELECT r.day, CAST(rank AS INTEGER) AS rank, {key}, freq, 100.0 * freq / total AS pct
FROM r JOIN t USING (day) WHERE rank <= {k}
"""


TOP_HASHTAGS_PER_DAY_SQL = _top_per_day_sql("hashtags", "hashtag", 5)
TOP_TERMS_PER_DAY_SQL = _top_per_day_sql("terms", "term", 10)

HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT {_HOUR} AS hour_start, lower(hashtag) AS hashtag, count(*) AS n
FROM hashtags WHERE hashtag IS NOT NULL GROUP BY 1, 2
"""

TRENDING_HASHTAGS_SQL = f"""
WITH h AS (SELECT epoch_us(status_time) // 3600000000 AS hr, lower(hashtag) AS hashtag, count(*) AS n
           FROM hashtags WHERE hashtag IS NOT NULL GROUP BY 1, 2),
b AS (SELECT a.hr, a.hashtag, a.n, coalesce(sum(p.n), 0) / 24.0 AS baseline
      FROM h a LEFT JOIN h p ON p.hashtag = a.hashtag AND p.hr BETWEEN a.hr - 24 AND a.hr - 1
      GROUP BY 1, 2, 3)
SELECT to_timestamp(hr * 3600) AS hour_start, hashtag, n, baseline,
       CASE WHEN baseline > 0 THEN n / baseline END AS ratio
FROM b WHERE n >= 10 AND n >= 3 * baseline
"""

EMERGING_TERMS_DAILY_SQL = f"""
WITH d AS (SELECT epoch_us(status_time) // 86400000000 AS dn, lower(term) AS term, count(*) AS cnt
           FROM terms WHERE term IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.dn, a.term, a.cnt, coalesce(sum(b.cnt), 0) / 7.0 AS prior
      FROM d a LEFT JOIN d b ON b.term = a.term AND b.dn BETWEEN a.dn - 7 AND a.dn - 1
      GROUP BY 1, 2, 3)
SELECT DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, term, cnt AS count, prior, cnt / (1 + prior) AS score
FROM p WHERE cnt >= 20 AND cnt / (1 + prior) >= 4
"""

SENTIMENT_SHARE_HOURLY_SQL = f"""
SELECT (epoch_us(status_time) // 3600000000) * 3600000 AS hour_ms, count(*) AS total,
       100.0 * count(*) FILTER (WHERE label = 'positive') / count(*) AS positive,
       100.0 * count(*) FILTER (WHERE label = 'negative') / count(*) AS negative,
       100.0 * count(*) FILTER (WHERE label = 'neutral') / count(*) AS neutral
FROM {_LABELLED} GROUP BY 1
"""

DAILY_SENTIMENT_INDEX_SQL = f"""
SELECT {_DAY} AS day,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral,
       (count(*) FILTER (WHERE label = 'positive') - count(*) FILTER (WHERE label = 'negative'))
           / count(*) AS net_index
FROM {_LABELLED} GROUP BY 1
"""

NEGATIVE_SPIKE_ALERTS_SQL = f"""
WITH s AS ({SENTIMENT_SHARE_HOURLY_SQL}),
b AS (SELECT a.hour_ms, a.total, a.negative, avg(p.negative) AS baseline
      FROM s a LEFT JOIN s p ON p.hour_ms >= a.hour_ms - 86400000 AND p.hour_ms < a.hour_ms
      GROUP BY 1, 2, 3)
SELECT hour_ms, total, negative, baseline, negative - baseline AS jump
FROM b WHERE baseline IS NOT NULL AND total >= 30 AND negative >= baseline + 15
"""

APPROX_DISTINCT_HASHTAGS_DAILY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS rows, CAST(count(DISTINCT lower(hashtag)) AS DOUBLE) AS distinct_hashtags
FROM hashtags WHERE hashtag IS NOT NULL GROUP BY 1
"""

APPROX_DISTINCT_STATUSES_HOURLY_SQL = f"""
SELECT {_HOUR} AS hour_start, count(*) AS rows, CAST(count(DISTINCT status) AS DOUBLE) AS distinct_statuses
FROM sentiments WHERE status IS NOT NULL GROUP BY 1
"""

APPROX_HEAVY_TERMS_SQL = """
WITH c AS (SELECT lower(term) AS term, count(*) AS n FROM terms WHERE term IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS total FROM terms WHERE term IS NOT NULL)
SELECT term, CAST(n AS DOUBLE) AS est_freq, 100.0 * n / total AS est_pct FROM c, t WHERE n >= 0.01 * total
"""


def _stored_tokens_sql() -> str:
    from moodwire.plans.analysis import sql_clean, sql_fold, sql_tokens
    return sql_tokens(sql_clean(sql_fold("status")))


def _tags_sql() -> str:
    return "list_distinct(list_transform(regexp_extract_all(status, '#([A-Za-z0-9_]+)', 1), lambda t: lower(t)))"


HASHTAG_COOCCURRENCE_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS id, {_tags_sql()} AS tags FROM sentiments WHERE status IS NOT NULL),
e AS (SELECT id, unnest(tags) AS tag FROM m)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM e a JOIN e b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2
"""

HASHTAG_SENTIMENT_MIX_SQL = f"""
WITH m AS (SELECT label, {_tags_sql()} AS tags FROM {_LABELLED} WHERE status IS NOT NULL),
e AS (SELECT label, unnest(tags) AS hashtag FROM m)
SELECT hashtag, count(*) AS messages,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral,
       count(*) FILTER (WHERE label = 'negative') / count(*) AS negative_share
FROM e GROUP BY 1
"""

HASHTAG_SENTIMENT_TREND_DAILY_SQL = f"""
WITH f AS (SELECT {_DAY} AS day, lower(hashtag) AS hashtag, count(*) AS occurrences
           FROM hashtags WHERE hashtag IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20),
e AS (SELECT {_DAY} AS day, label, unnest({_tags_sql()}) AS hashtag FROM {_LABELLED} WHERE status IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS messages, count(*) FILTER (WHERE label = 'negative') AS negative
      FROM e GROUP BY 1, 2),
b AS (SELECT f.day, f.hashtag, sum(c.negative) / sum(c.messages) AS baseline
      FROM f JOIN c ON c.hashtag = f.hashtag AND c.day BETWEEN f.day - 7 AND f.day - 1 GROUP BY 1, 2)
SELECT f.day, f.hashtag, occurrences, coalesce(messages, 0) AS messages, coalesce(negative, 0) AS negative,
       negative / messages AS negative_share, baseline
FROM f LEFT JOIN c USING (day, hashtag) LEFT JOIN b USING (day, hashtag)
"""


def _topics_sql() -> str:
    from moodwire.config import TOPIC_PHRASES
    return "[" + ", ".join(f"'{p}'" for p in TOPIC_PHRASES) + "]"


TOPIC_SENTIMENT_DAILY_SQL = f"""
WITH m AS (SELECT {_DAY} AS day, label,
                  list_filter({_topics_sql()}, lambda p: contains(lower(status), p)) AS topics
           FROM {_LABELLED} WHERE status IS NOT NULL),
e AS (SELECT day, label, unnest(topics) AS topic FROM m)
SELECT day, topic,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral
FROM e GROUP BY 1, 2
"""


def _top_bigrams_sql() -> str:
    from moodwire.plans.analysis import sql_stop_words
    return f"""
WITH m AS (SELECT {_stored_tokens_sql()} AS t FROM sentiments WHERE status IS NOT NULL),
p AS (SELECT unnest(list_zip(t[1:len(t) - 1], t[2:])) AS g FROM m WHERE len(t) >= 2),
f AS (SELECT lower(g[1]) AS first, lower(g[2]) AS second FROM p)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, first, second) AS INTEGER) AS rank, first, second,
       count(*) AS n
FROM f WHERE NOT list_contains({sql_stop_words()}, first) AND NOT list_contains({sql_stop_words()}, second)
GROUP BY 2, 3 ORDER BY n DESC, first, second LIMIT 20
"""


TOP_BIGRAMS_SQL = _top_bigrams_sql()

LEXICON_COVERAGE_DAILY_SQL = f"""
WITH m AS (SELECT {_DAY} AS day, list_filter({_stored_tokens_sql()}, lambda t: length(t) > 1) AS t
           FROM sentiments WHERE status IS NOT NULL),
e AS (SELECT day, unnest(t) AS tok FROM m),
k AS (SELECT e.day, count(*) AS tokens, count(l.word) AS known
      FROM e LEFT JOIN lexicon l ON l.word = e.tok GROUP BY 1)
SELECT d.day, coalesce(k.tokens, 0) AS tokens, coalesce(k.known, 0) AS known,
       CASE WHEN coalesce(k.tokens, 0) > 0 THEN k.known / k.tokens END AS coverage
FROM (SELECT DISTINCT day FROM m) d LEFT JOIN k USING (day)
"""


def _negativity_lift_sql() -> str:
    from moodwire.plans.analysis import sql_stop_words
    return f"""
WITH lab AS (SELECT label, status FROM {_LABELLED}),
tot AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE label = 'negative') AS n_neg FROM lab),
m AS (SELECT row_number() OVER () AS id, label,
             list_distinct(list_filter(list_transform({_stored_tokens_sql()}, lambda t: lower(t)),
                                       lambda t: NOT list_contains({sql_stop_words()}, t))) AS terms
      FROM lab WHERE status IS NOT NULL),
e AS (SELECT label, unnest(terms) AS term FROM m),
c AS (SELECT term, count(*) AS rows, count(*) FILTER (WHERE label = 'negative') AS negative FROM e GROUP BY 1)
SELECT term, rows, negative, (negative / rows) / (n_neg / n_all) AS lift FROM c, tot WHERE rows >= 50
"""


TERM_NEGATIVITY_LIFT_SQL = _negativity_lift_sql()

HASHTAG_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS (SELECT tag_a, tag_b FROM ({HASHTAG_COOCCURRENCE_SQL}) WHERE n >= 3),
e AS (SELECT tag_a AS src, tag_b AS dst FROM pairs UNION SELECT tag_b, tag_a FROM pairs),
reach(node, comp) AS (
  SELECT DISTINCT src, src FROM e
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN e ON e.src = r.node),
c AS (SELECT node, min(comp) AS component FROM reach GROUP BY 1)
SELECT node AS hashtag, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""

# Weighted PageRank by plain power iteration (300 rounds, far past the
# convergence of this graph), as a recursive query.
HASHTAG_PAGERANK_SQL = f"""
WITH RECURSIVE pairs AS ({HASHTAG_COOCCURRENCE_SQL}),
e AS (SELECT tag_a AS src, tag_b AS dst, n FROM pairs UNION ALL SELECT tag_b, tag_a, n FROM pairs),
w AS (SELECT src, sum(n) AS total FROM e GROUP BY 1),
t AS (SELECT e.src, e.dst, e.n / w.total AS p FROM e JOIN w USING (src)),
nodes AS (SELECT DISTINCT src AS node FROM e),
cnt AS (SELECT count(*) AS k FROM nodes),
pr(it, node, rank) AS (
  SELECT 0, node, 1.0 / k FROM nodes, cnt
  UNION ALL
  SELECT pr.it + 1, t.dst, 0.15 / any_value(cnt.k) + 0.85 * sum(pr.rank * t.p)
  FROM pr JOIN t ON t.src = pr.node, cnt WHERE pr.it < 300 GROUP BY pr.it, t.dst)
SELECT node AS hashtag, rank FROM pr WHERE it = 300
"""
