"""Trending items and categories: view counts per sliding window and their top n.

Default windows are one hour long and slide every five minutes, so each view
counts in twelve windows.  Items are ranked by views, ties by ascending id,
with consecutive ranks from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n
from shoplens.operators.windows import hopping_counts, tasks_for
from shoplens.plans.common import page_views, with_day_of, write_table
from shoplens.sources.tables import read_table

HOUR = 3600
FIVE_MINUTES = 300


def item_view_counts(actions: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES,
                     keys: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """Views per (window end, keys) for every key viewed in the window."""
    views = page_views(actions)
    for k in keys:
        views = views.where(F.col(k).isNotNull())
    counts = hopping_counts(views, list(keys), "epoch_s", size, slide, out_count="view_count",
                            tasks=tasks_for(actions, size // slide))
    return counts.select(F.timestamp_seconds("end").alias("window_end"), *keys, "view_count")


def hot_items(actions: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES, n: int = 5) -> DataFrame:
    """Top ``n`` viewed items per window: (window_end, rank, item_id, view_count)."""
    counts = item_view_counts(actions, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "view_count")


def hot_items_per_category(actions: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES,
                           n: int = 3) -> DataFrame:
    """Top ``n`` items inside each category per window.

    A task holds few items of a category and window, so ranking them before the
    shuffle would drop next to none: the counts are dealt to as many tasks as they
    need, and ranked there.
    """
    counts = item_view_counts(actions, size, slide, keys=("category_id", "item_id"))
    counts = counts.repartition(tasks_for(actions, size // slide), "window_end", "category_id")
    ranked = top_n(counts, ["window_end", "category_id"], [F.col("view_count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "category_id", F.col("rank").cast("int"), "item_id", "view_count")


def hot_categories(actions: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES, n: int = 5) -> DataFrame:
    """Top ``n`` viewed categories per window."""
    counts = item_view_counts(actions, size, slide, keys=("category_id",))
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("category_id")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "category_id", "view_count")


# The per-window item counts, as SQL over a view of page-view rows: views are
# first counted per slide-long pane, and each pane then adds its count to the
# size / slide windows it belongs to (ends are multiples of the slide).  An item's
# panes are dealt to one task first, so that its windows need no further shuffle.
ITEM_COUNTS_SQL = """
WITH panes AS (
  SELECT item_id, CAST(floor(epoch_s / {slide}) AS BIGINT) AS pane, count(*) AS n
  FROM {views}
  GROUP BY item_id, CAST(floor(epoch_s / {slide}) AS BIGINT)
),
dealt AS (SELECT /*+ REPARTITION({tasks}, item_id) */ * FROM panes)
SELECT timestamp_seconds((pane + k) * {slide}) AS window_end, item_id, sum(n) AS view_count
FROM dealt LATERAL VIEW explode(sequence(1, {per_window})) w AS k
GROUP BY pane + k, item_id
"""

# The ranking, as SQL over the registered counts view.
RANKING_SQL = """
SELECT window_end, CAST(rank AS INT) AS rank, item_id, view_count
FROM (
  SELECT window_end, item_id, view_count,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM {counts}
)
WHERE rank <= {n}
"""


def hot_items_sql(spark: SparkSession, actions: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES,
                  n: int = 5, counts_view: str = "item_window_counts") -> DataFrame:
    """The hot-items ranking through Spark SQL: counts registered as a view, then ranked."""
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    views_name = f"{counts_view}_views"
    page_views(actions).createOrReplaceTempView(views_name)
    counts_sql = ITEM_COUNTS_SQL.format(views=views_name, slide=slide, per_window=size // slide,
                                        tasks=tasks_for(actions, 2 * size // slide))  # grouped, then sorted
    spark.sql(counts_sql).createOrReplaceTempView(counts_view)
    return spark.sql(RANKING_SQL.format(counts=counts_view, n=n))


def write_item_view_counts(counts: DataFrame, path: str) -> None:
    """Store the full count table partitioned by the UTC day of the window end."""
    write_table(with_day_of(counts, "window_end"), path, partition_by=["day"])


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items per one-hour window sliding every five minutes."""
    return hot_items(read_table(spark, data_dir, "user_behavior"))


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranking, computed by SQL over a registered counts view."""
    return hot_items_sql(spark, read_table(spark, data_dir, "user_behavior"))


def item_view_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's views per one-hour window sliding every five minutes."""
    return item_view_counts(read_table(spark, data_dir, "user_behavior"))


def hot_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items of each category per sliding hour."""
    return hot_items_per_category(read_table(spark, data_dir, "user_behavior"))


def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 categories per sliding hour."""
    return hot_categories(read_table(spark, data_dir, "user_behavior"))


# Reference answers in DuckDB SQL over the raw tables (views named as the tables).
HOT_ITEMS_DUCKDB = """
WITH pv AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL),
ends AS (SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS e FROM pv, range(1, 13) r(k)),
counts AS (SELECT e, item_id, count(*) AS view_count FROM ends GROUP BY e, item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rk FROM counts)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rk <= 5
"""

ITEM_VIEW_COUNTS_DUCKDB = """
WITH pv AS (SELECT item_id, epoch_s FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL),
ends AS (SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS e FROM pv, range(1, 13) r(k))
SELECT make_timestamp(e * 1000000) AS window_end, item_id, count(*) AS view_count FROM ends GROUP BY e, item_id
"""

HOT_ITEMS_PER_CATEGORY_DUCKDB = """
WITH pv AS (SELECT category_id, item_id, epoch_s FROM user_behavior
            WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL),
ends AS (SELECT category_id, item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS e FROM pv, range(1, 13) r(k)),
counts AS (SELECT e, category_id, item_id, count(*) AS view_count FROM ends GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e, category_id ORDER BY view_count DESC, item_id) AS rk FROM counts)
SELECT make_timestamp(e * 1000000) AS window_end, category_id, CAST(rk AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rk <= 3
"""

HOT_CATEGORIES_DUCKDB = """
WITH pv AS (SELECT category_id, epoch_s FROM user_behavior
            WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL),
ends AS (SELECT category_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS e FROM pv, range(1, 13) r(k)),
counts AS (SELECT e, category_id, count(*) AS view_count FROM ends GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, category_id) AS rk FROM counts)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, category_id, view_count
FROM ranked WHERE rk <= 5
"""
