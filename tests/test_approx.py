"""Approximate aggregates against exact SQL within their stated error."""

from __future__ import annotations

from moodwire.plans import insights
from tests.compare import duck

EXACT_DELAYS_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(process_time) // 86400000000 AS INTEGER) AS day,
       epoch_us(process_time) // 1000000 - epoch_us(status_time) // 1000000 AS delay
FROM sentiments WHERE epoch_us(status_time) <> 1000000
"""


def test_distinct_estimates_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duck(tables)
    for fn, sql, key, col in (
            (insights.approx_distinct_hashtags_daily, insights.APPROX_DISTINCT_HASHTAGS_DAILY_SQL, "day",
             "distinct_hashtags"),
            (insights.approx_distinct_statuses_hourly, insights.APPROX_DISTINCT_STATUSES_HOURLY_SQL,
             "hour_start", "distinct_statuses")):
        exact = {r[0]: (r[1], r[2]) for r in con.execute(sql).fetchall()}
        got = {r[key]: (r["rows"], r[col]) for r in fn(spark, tables).collect()}
        assert len(got) == len(exact)
        for k, (rows, est) in got.items():
            key_exact = [v for kk, v in exact.items() if str(kk)[:10] == str(k)[:10]
                         and (key == "day" or kk.replace(tzinfo=None) == k)]
            assert key_exact, k
            erows, edist = key_exact[0]
            assert rows == erows
            assert abs(est - edist) <= 0.05 * edist


def test_delay_quantiles_within_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    delays: dict = {}
    for day, d in duck(tables).execute(EXACT_DELAYS_SQL).fetchall():
        delays.setdefault(str(day), []).append(d)
    for r in insights.approx_delay_quantiles(spark, tables).collect():
        vals = sorted(delays[str(r.day)])
        assert r.messages == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, -(-int(q * len(vals) * 1000) // 1000))
            exact = vals[min(len(vals), target) - 1]
            ok_value = abs(est - exact) <= 0.1 * abs(exact)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            ok_rank = any(abs(rk - q * len(vals)) <= 0.01 * len(vals) + 1 for rk in ranks)
            assert ok_value or ok_rank, (r.day, q, est, exact)
