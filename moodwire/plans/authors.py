"""Author-level reports over the landed feed.

Statuses carry their author (`user.id`), which the queued messages do not, so
author reports score the tracked statuses themselves with the same cleaning
and lexicon scorer as the analysis stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire import config
from moodwire.config import LOWER_LABELS
from moodwire.functions import text as T
from moodwire.operators import ingest as I
from moodwire.operators.copies import similar_statuses
from moodwire.operators.sentiment import score_sentiment
from moodwire.functions.timefn import status_time, utc_day
from moodwire.sources.tables import read_table, spread


def author_sentiment_profile(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Per author of tracked statuses: distinct statuses (redeliveries
    counted once), label counts from the lexicon scorer, negative share, and
    the author's `top` hashtags by use (ties by name).

    Statuses are deduplicated by id with a min over a struct led by the
    offset (partial aggregation). Author counts and (author, hashtag) counts
    are hash aggregations, so the relay account that posts a large share of
    the feed is combined map-side; the per-author top-k ranks pre-counted
    hashtags only."""
    lines = spread(read_table(spark, tables_dir, "status_feed"))
    tracked = I.track_filter(I.usable_statuses(I.parse_status_lines(lines)))
    keyed = tracked.where(F.col("user_id").isNotNull()).withColumn(
        "_key", F.coalesce(F.col("status_id").cast("string"),
                           F.concat(F.lit("line:"), F.col("feed_offset").cast("string"))))
    firsts = keyed.groupBy("_key").agg(F.min(F.struct("feed_offset", "user_id", "text")).alias("_f")).select(
        F.col("_f.user_id").alias("user_id"), F.col("_f.text").alias("text"))
    folded = firsts.withColumn("status", T.fold_case("text")).withColumn("clean_text", T.clean_text("status"))
    lex = read_table(spark, tables_dir, "lexicon").select("word", "valence")
    mods = read_table(spark, tables_dir, "modifiers").select("word", "kind")
    scored = score_sentiment(folded, "clean_text", lex, mods).withColumn("label", F.lower("sentiment"))
    scored = scored.persist()
    per_author = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("statuses"),
        *[F.count_if(F.col("label") == l).alias(l) for l in LOWER_LABELS])
    tags = (scored.select("user_id", F.explode(F.transform(T.extract_hashtags("status"),
                                                           lambda t: F.lower(t))).alias("hashtag"))
            .groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("user_id").orderBy(F.desc("_n"), "hashtag")
    top_tags = (tags.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
                .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_r", "hashtag"))).alias("_t")))
    return per_author.join(top_tags, "user_id", "left").select(
        "user_id", "statuses", *LOWER_LABELS,
        (F.col("negative") / F.col("statuses")).alias("negative_share"),
        F.coalesce(F.transform("_t", lambda e: e["hashtag"]), F.array().cast("array<string>")).alias(
            "top_hashtags"))


def relay_account_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: distinct tracked statuses with a known author, the
    number of authors, and the most active author (ties to the smaller id)
    with its share of the day's statuses.

    Counts per (day, author) are a hash aggregation, so a relay account's
    rows are combined map-side; picking the top author is a max over a
    struct of (count, -id) per day, again with a partial step."""
    lines = spread(read_table(spark, tables_dir, "status_feed"))
    tracked = I.track_filter(I.usable_statuses(I.parse_status_lines(lines))).where(
        F.col("user_id").isNotNull())
    key = F.coalesce(F.col("status_id").cast("string"),
                     F.concat(F.lit("line:"), F.col("feed_offset").cast("string")))
    firsts = tracked.groupBy(key.alias("_key")).agg(
        F.min(F.struct("feed_offset", "user_id", "timestamp_ms")).alias("_f"))
    days = firsts.select(
        utc_day(status_time("_f.timestamp_ms")).alias("day"),
        F.col("_f.user_id").alias("user_id"))
    per_author = days.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_author.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("statuses"), F.count(F.lit(1)).alias("authors"),
        F.max(F.struct("_n", (-F.col("user_id")).alias("_neg_id"))).alias("_top"))
    return per_day.select(
        "day", "statuses", "authors", (-F.col("_top._neg_id")).alias("top_user_id"),
        F.col("_top._n").alias("top_statuses"),
        (F.col("_top._n") / F.col("statuses")).alias("top_share"))


# A repost names its original account first: "RT @account: text".
REPOST_PATTERN = r"\A(?i:RT) @([A-Za-z0-9_]+):"


def _first_of_each_status(statuses: DataFrame, *columns: str) -> DataFrame:
    """`columns` of the first delivery of each status; a status without an id
    is known by its line and counts by itself."""
    key = F.coalesce(F.col("status_id").cast("string"),
                     F.concat(F.lit("line:"), F.col("feed_offset").cast("string")))
    firsts = statuses.groupBy(key.alias("_key")).agg(F.min(F.struct("feed_offset", *columns)).alias("_f"))
    return firsts.select(*[F.col(f"_f.{c}").alias(c) for c in columns])


def reposted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per original account: its reposts among the tracked statuses, the number
    of accounts that made them, and the share of the most active one.

    Reposts are counted per (account, reposter) first, so neither a popular
    account nor a busy reposter gathers its rows in one task."""
    lines = spread(read_table(spark, tables_dir, "status_feed"))
    tracked = I.track_filter(I.usable_statuses(I.parse_status_lines(lines)))
    account = F.lower(F.regexp_extract("text", REPOST_PATTERN, 1))
    reposts = _first_of_each_status(tracked, "text", "user_id").select(account.alias("account"), "user_id").where(
        F.col("account") != "")
    pairs = reposts.groupBy("account", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    top = F.max(F.when(F.col("user_id").isNotNull(), F.col("_n")))
    return pairs.groupBy("account").agg(
        F.sum("_n").alias("reposts"), F.count("user_id").alias("reposters"),
        (top / F.sum("_n")).alias("top_share"))


def suggest_hashtags_to_track(spark: SparkSession, tables_dir: str, min_statuses: int = 20) -> DataFrame:
    """Hashtags that the topic phrases miss: how many English statuses carry
    each, how many of those are on topic, and how much more often than all
    statuses (lift).

    An empty hashtag added to every status counts all of them in the same
    aggregation, so the feed is parsed once."""
    lines = spread(read_table(spark, tables_dir, "status_feed"))
    english = I.usable_statuses(I.parse_status_lines(lines)).where(F.col("lang").isin(*config.DEFAULT_LANGUAGES))
    lower = F.lower("text")
    covered = (*config.DEFAULT_TRACK, *config.TOPIC_PHRASES)
    tags = F.array_distinct(F.transform(T.extract_hashtags("text"), lambda t: F.lower(t)))
    carried = _first_of_each_status(english, "text").select(
        (T.contains_any(lower, config.DEFAULT_TRACK) & T.contains_any(lower, config.TOPIC_PHRASES)).alias("_on"),
        F.explode(F.array_append(F.filter(tags, lambda t: ~T.contains_any(t, covered)), F.lit(""))).alias("hashtag"))
    counts = carried.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if("_on").alias("on_topic"),
        F.max(F.col("hashtag") == "").alias("_all"))
    totals = counts.agg(F.max(F.when(F.col("_all"), F.col("statuses"))).alias("_statuses"),
                        F.max(F.when(F.col("_all"), F.col("on_topic"))).alias("_on_topic"))
    found = counts.where(~F.col("_all") & (F.col("statuses") >= min_statuses))
    share = F.col("on_topic") / F.col("statuses")
    return found.join(F.broadcast(totals), F.lit(True)).select(
        "hashtag", "statuses", "on_topic",
        F.try_divide(share, F.col("_on_topic") / F.col("_statuses")).alias("lift"))


def copied_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses that other accounts posted nearly word for word without marking
    them as reposts, with the number of copies and of their authors."""
    lines = spread(read_table(spark, tables_dir, "status_feed"))
    known = I.usable_statuses(I.parse_status_lines(lines)).where(
        F.col("status_id").isNotNull() & F.col("user_id").isNotNull())
    own = _first_of_each_status(known, "status_id", "user_id", "text").where(~F.col("text").rlike(REPOST_PATTERN))
    words = F.array_distinct(T.clean_tokens(T.clean_text(T.fold_case("text"))))
    return similar_statuses(own.select("status_id", "user_id", words.alias("words")))


def _author_profile_sql() -> str:
    from moodwire.plans.analysis import _analyze_messages_sql, sql_fold
    from moodwire.plans.ingest import PARSE_STATUSES_SQL, TRACK_FILTER_SQL
    return f"""
WITH tr AS (SELECT t.feed_offset, t.status_id, t.text, p.user_id
            FROM ({TRACK_FILTER_SQL}) t JOIN ({PARSE_STATUSES_SQL}) p USING (feed_offset)
            WHERE p.user_id IS NOT NULL),
f AS (SELECT coalesce(CAST(status_id AS VARCHAR), 'line:' || CAST(feed_offset AS VARCHAR)) AS k,
             arg_min(user_id, feed_offset) AS user_id, arg_min(text, feed_offset) AS text
      FROM tr GROUP BY 1),
m AS (SELECT row_number() OVER () AS msg_offset, CAST(NULL AS TIMESTAMP) AS process_time,
             CAST(NULL AS TIMESTAMP) AS status_time, {sql_fold("text")} AS status, user_id FROM f),
s AS ({_analyze_messages_sql("SELECT msg_offset, process_time, status_time, status FROM m")}),
j AS (SELECT m.user_id, m.status, lower(s.sentiment) AS label FROM m JOIN s USING (msg_offset)),
a AS (SELECT user_id, count(*) AS statuses,
             count(*) FILTER (WHERE label = 'positive') AS positive,
             count(*) FILTER (WHERE label = 'negative') AS negative,
             count(*) FILTER (WHERE label = 'neutral') AS neutral
      FROM j GROUP BY 1),
tg AS (SELECT user_id, lower(unnest(regexp_extract_all(status, '#([A-Za-z0-9_]+)', 1))) AS hashtag FROM j),
tc AS (SELECT user_id, hashtag, count(*) AS n FROM tg GROUP BY 1, 2),
tr3 AS (SELECT user_id, hashtag, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, hashtag) AS r FROM tc),
tl AS (SELECT user_id, list(hashtag ORDER BY r) AS top_hashtags FROM tr3 WHERE r <= 3 GROUP BY 1)
SELECT a.user_id, statuses, positive, negative, neutral, negative / statuses AS negative_share,
       coalesce(tl.top_hashtags, []) AS top_hashtags
FROM a LEFT JOIN tl USING (user_id)
"""


AUTHOR_SENTIMENT_PROFILE_SQL = _author_profile_sql()


def _relay_share_sql() -> str:
    from moodwire.plans.ingest import PARSE_STATUSES_SQL, TRACK_FILTER_SQL
    return f"""
WITH tr AS (SELECT t.feed_offset, t.status_id, t.timestamp_ms, p.user_id
            FROM ({TRACK_FILTER_SQL}) t JOIN ({PARSE_STATUSES_SQL}) p USING (feed_offset)
            WHERE p.user_id IS NOT NULL),
f AS (SELECT coalesce(CAST(status_id AS VARCHAR), 'line:' || CAST(feed_offset AS VARCHAR)) AS k,
             arg_min(user_id, feed_offset) AS user_id, arg_min(timestamp_ms, feed_offset) AS ts FROM tr GROUP BY 1),
d AS (SELECT DATE '1970-01-01' + CAST((CAST(ts AS BIGINT) // 1000) // 86400 AS INTEGER) AS day, user_id FROM f),
c AS (SELECT day, user_id, count(*) AS n FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, user_id) AS rk,
             sum(n) OVER (PARTITION BY day) AS statuses, count(*) OVER (PARTITION BY day) AS authors FROM c)
SELECT day, CAST(statuses AS BIGINT) AS statuses, authors, user_id AS top_user_id, n AS top_statuses,
       n / statuses AS top_share
FROM r WHERE rk = 1
"""


RELAY_ACCOUNT_SHARE_DAILY_SQL = _relay_share_sql()


def _first_statuses_sql(where: str) -> str:
    from moodwire.plans.ingest import PARSE_STATUSES_SQL, STATUS_REASON_SQL
    return f"""
SELECT min(status_id) AS status_id, arg_min(text, feed_offset) AS text,
       arg_min(struct_pack(u := user_id), feed_offset).u AS user_id
FROM ({PARSE_STATUSES_SQL}) p
WHERE feed_offset IN (SELECT feed_offset FROM status_feed WHERE ({STATUS_REASON_SQL}) IS NULL) AND {where}
GROUP BY coalesce(CAST(status_id AS VARCHAR), 'line:' || CAST(feed_offset AS VARCHAR))
"""


REPOSTED_ACCOUNTS_SQL = f"""
WITH r AS (SELECT lower(regexp_extract(text, '^[Rr][Tt] @([A-Za-z0-9_]+):', 1)) AS account, user_id
           FROM ({_first_statuses_sql("lang = 'en' AND contains(lower(text), 'trump')")})),
c AS (SELECT account, user_id, count(*) AS n FROM r WHERE account <> '' GROUP BY 1, 2)
SELECT account, CAST(sum(n) AS BIGINT) AS reposts, count(user_id) AS reposters,
       max(n) FILTER (WHERE user_id IS NOT NULL) / sum(n) AS top_share
FROM c GROUP BY 1
"""


def _suggest_hashtags_sql() -> str:
    def any_of(x: str, words: tuple[str, ...]) -> str:
        return "(" + " OR ".join(f"contains({x}, '{w}')" for w in words) + ")"

    on_topic = f"contains(lower(text), 'trump') AND {any_of('lower(text)', config.TOPIC_PHRASES)}"
    return f"""
WITH s AS (SELECT row_number() OVER () AS i, text, {on_topic} AS on_topic
           FROM ({_first_statuses_sql("lang = 'en'")})),
h AS (SELECT DISTINCT i, on_topic, lower(unnest(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1))) AS hashtag FROM s),
c AS (SELECT hashtag, count(*) AS statuses, count(*) FILTER (WHERE on_topic) AS on_topic FROM h
      WHERE NOT {any_of('hashtag', ('trump', *config.TOPIC_PHRASES))} GROUP BY 1 HAVING count(*) >= 20),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE on_topic) AS hits FROM s)
SELECT hashtag, statuses, on_topic, CASE WHEN hits > 0 THEN (on_topic / statuses) / (hits / n) END AS lift FROM c, t
"""


SUGGEST_HASHTAGS_TO_TRACK_SQL = _suggest_hashtags_sql()


def _copied_statuses_sql() -> str:
    from moodwire.plans.analysis import sql_clean, sql_fold, sql_tokens
    words = f"list_distinct({sql_tokens(sql_clean(sql_fold('text')))})"
    return f"""
WITH s AS (SELECT status_id, user_id, {words} AS w
           FROM ({_first_statuses_sql("status_id IS NOT NULL AND user_id IS NOT NULL")})
           WHERE NOT regexp_matches(text, '^[Rr][Tt] @[A-Za-z0-9_]+:')),
k AS (SELECT * FROM s WHERE len(w) >= 4),
e AS (SELECT status_id, user_id, len(w) AS n, unnest(w) AS word FROM k),
p AS (SELECT a.status_id, b.status_id AS other, b.user_id AS author
      FROM e a JOIN e b ON a.word = b.word AND a.user_id <> b.user_id
      GROUP BY a.status_id, b.status_id, b.user_id, a.n, b.n
      HAVING count(*) * 10 >= 7 * (a.n + b.n - count(*)))
SELECT status_id, count(*) AS copies, count(DISTINCT author) AS authors, least(status_id, min(other)) AS first_id
FROM p GROUP BY 1
"""


COPIED_STATUSES_SQL = _copied_statuses_sql()
