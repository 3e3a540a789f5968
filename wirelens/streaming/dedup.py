"""Keep the first fetch of every article in a stored table that a stream feeds.

Each micro-batch is reduced to one row per (url, topic), the one fetched first,
and added to the table as an increment. A read takes the first row over all
increments, so a row that was fetched earlier replaces the stored one however late
it comes, and no key has to be held in the stream's state. Rows without a url
can't be told apart and are all kept.

The cost of a micro-batch depends on its own size alone. An increment counts once
it is complete, and once per micro-batch, so a batch that runs again after a stop
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirelens.tables import complete_folders

OUT_COLS = ["url", "topic", "source", "title", "description", "extracted_at", "published_at"]
OUT_SCHEMA = ", ".join(f"{c} string" for c in OUT_COLS)
ORDER = ["extracted_at", "source", "title", "description", "published_at"]  # the least row is kept, NULL first


def first_fetches(rows: DataFrame) -> DataFrame:
    """The first fetch per (url, topic), and all rows without a url."""
    firsts = (rows.where(F.col("url").isNotNull()).groupBy("url", "topic")
              .agg(F.min(F.struct(*ORDER)).alias("first")).select("url", "topic", "first.*"))
    return firsts.select(*OUT_COLS).unionByName(rows.where(F.col("url").isNull()).select(*OUT_COLS))


def keep_first_fetches(articles: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Feed the table in ``folder`` from a stream of articles."""
    def add(batch: DataFrame, batch_id: int) -> None:
        first_fetches(batch).write.parquet(f"{folder}/{batch_id:012d}-{uuid.uuid4().hex}")

    w = articles.select(*OUT_COLS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()


def first_fetch_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table in ``folder`` as of now."""
    increments = {name.split("-")[0]: f"{folder}/{name}" for name in complete_folders(spark, folder)}
    if not increments:
        return spark.createDataFrame([], OUT_SCHEMA)
    return first_fetches(spark.read.schema(OUT_SCHEMA).parquet(*increments.values()))
