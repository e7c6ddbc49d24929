"""Hot pages from the web access log, with allowed lateness and a late-rows output.

Lines are taken in arrival (``seq``) order.  The watermark a line meets is the
largest time of earlier readable lines minus 1 s.  A GET request for a
non-static page counts in each 10-minute window (sliding every 5 s) that holds
its time and whose end + 60 s is still after that watermark.  Requests too
late for all of their windows go to the late-rows output instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import ends_with_any
from shoplens.operators.lateness import arrival_watermark
from shoplens.operators.ranking import top_n
from shoplens.operators.windows import hopping_counts, tasks_for
from shoplens.sources.access_log import parse_lines
from shoplens.sources.tables import read_table

# URL endings of static files that are not pages (case-sensitive, end of text only).
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")

SIZE = 600
SLIDE = 5
OUT_OF_ORDER = 1
ALLOWED_LATENESS = 60


def page_requests() -> Column:
    """Whether a parsed log line is a GET request for a page."""
    return F.col("valid") & (F.col("method") == "GET") & ~ends_with_any(F.col("url"), STATIC_SUFFIXES)


def timed_requests(log: DataFrame, out_of_order: int = OUT_OF_ORDER, slide: int = SLIDE,
                   lateness: int = ALLOWED_LATENESS) -> DataFrame:
    """Readable page requests with their arrival watermark and first open window.

    Returns seq, ts, t (epoch seconds), ip, url, watermark (epoch seconds) and
    ``first_pane``: the first window-end pane the request may still count in.
    """
    parsed = parse_lines(log).withColumn("t", F.unix_seconds("ts"))
    marked = arrival_watermark(parsed, ["seq"], "t", delay=out_of_order, counts=F.col("valid"))
    requests = marked.where(page_requests())
    first_pane = F.when(F.col("watermark").isNotNull(),
                        F.floor((F.col("watermark") - lateness) / slide) + 1)
    return requests.select("seq", "ts", "t", "ip", "url", "watermark", first_pane.alias("first_pane"))


def hot_pages(log: DataFrame, size: int = SIZE, slide: int = SLIDE, n: int = 3,
              out_of_order: int = OUT_OF_ORDER, lateness: int = ALLOWED_LATENESS) -> DataFrame:
    """(window_end, rank, url, view_count): top ``n`` pages per window."""
    requests = timed_requests(log, out_of_order, slide, lateness)
    counts = hopping_counts(requests, ["url"], "t", size, slide, first_end_pane=F.col("first_pane"),
                            out_count="view_count", tasks=tasks_for(log, size // slide))
    counts = counts.select(F.timestamp_seconds("end").alias("window_end"), "url", "view_count")
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("url")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "view_count")


def hot_pages_late_rows(log: DataFrame, size: int = SIZE, slide: int = SLIDE,
                        out_of_order: int = OUT_OF_ORDER, lateness: int = ALLOWED_LATENESS) -> DataFrame:
    """Requests whose every window had closed: (seq, ts, ip, url, watermark)."""
    requests = timed_requests(log, out_of_order, slide, lateness)
    last_pane = F.floor(F.col("t") / slide) + size // slide
    late = requests.where(F.col("first_pane") > last_pane)
    return late.select("seq", "ts", "ip", "url", F.timestamp_seconds("watermark").alias("watermark"))


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 pages per 10-minute window sliding every 5 s, with 1 minute of lateness."""
    return hot_pages(read_table(spark, data_dir, "access_log"))


def hot_pages_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests that arrived too late for all of their windows."""
    return hot_pages_late_rows(read_table(spark, data_dir, "access_log"))


# DuckDB reference: the same rules written directly (running max in seq order).
PAGE_LINES_DUCKDB = r"""
WITH p AS (
  SELECT seq, string_split(line, ' ') AS f FROM access_log),
q AS (
  SELECT seq, f, CASE WHEN len(f) >= 7 AND regexp_full_match(f[4], '\d\d/\d\d/\d\d\d\d:\d\d:\d\d:\d\d')
                      THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM p),
v AS (SELECT seq, ts IS NOT NULL AS valid, f[1] AS ip, f[6] AS method, f[7] AS url,
             CAST(epoch(ts) AS BIGINT) AS t, ts FROM q)
"""

_REQUESTS_DUCKDB = PAGE_LINES_DUCKDB + r""",
w AS (SELECT *, max(CASE WHEN valid THEN t END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
      FROM v),
r AS (SELECT seq, ts, t, ip, url, wm,
             greatest(CAST(floor(t / 5) AS BIGINT) + 1,
                      coalesce(CAST(floor((wm - 60) / 5) AS BIGINT) + 1, -9223372036854775807)) AS fp,
             CAST(floor(t / 5) AS BIGINT) + 120 AS lp
      FROM w WHERE valid AND method = 'GET' AND NOT (url LIKE '%.css' OR url LIKE '%.js' OR url LIKE '%.png' OR url LIKE '%.ico'))
"""

HOT_PAGES_DUCKDB = _REQUESTS_DUCKDB + """,
e AS (SELECT url, pe FROM r, range(fp, lp + 1) x(pe) WHERE fp <= lp),
c AS (SELECT pe, url, count(*) AS view_count FROM e GROUP BY pe, url),
k AS (SELECT *, row_number() OVER (PARTITION BY pe ORDER BY view_count DESC, url) AS rk FROM c)
SELECT make_timestamp(pe * 5 * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, url, view_count FROM k WHERE rk <= 3
"""

HOT_PAGES_LATE_ROWS_DUCKDB = _REQUESTS_DUCKDB + """
SELECT seq, ts, ip, url, make_timestamp(wm * 1000000) AS watermark FROM r WHERE fp > lp
"""

# The same, after each tenth of the log: rankings of windows that differ from the ones before.
HOT_PAGES_REVISIONS_DUCKDB = _REQUESTS_DUCKDB + """,
b AS (SELECT min(seq) AS a, max(seq) AS z FROM access_log),
e AS (SELECT 1 + (10 * (seq - a)) // (z - a + 1) AS batch, url, pe FROM r, b, range(fp, lp + 1) x(pe) WHERE fp <= lp),
c AS (SELECT batch, pe, url, count(*) AS n FROM e GROUP BY ALL),
t AS (SELECT k.batch, pe, url, sum(n) AS view_count FROM (SELECT DISTINCT batch, pe FROM c) k JOIN c USING (pe)
      WHERE c.batch <= k.batch GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY batch, pe ORDER BY view_count DESC, url) AS rk FROM t QUALIFY rk <= 3),
s AS (SELECT batch, pe, string_agg(url || ' ' || view_count, ' ' ORDER BY rk) AS shown FROM k GROUP BY ALL),
d AS (SELECT batch, pe, shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY pe ORDER BY batch) AS differs FROM s)
SELECT CAST(batch AS INTEGER) AS batch, make_timestamp(pe * 5 * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, url,
       CAST(view_count AS BIGINT) AS view_count
FROM k JOIN d USING (batch, pe) WHERE differs
"""
