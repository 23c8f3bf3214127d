"""Sales reports maintained from purchase lines that arrive as files, in arrival order.

Late lines (a sale day weeks before the arrival) update the day they belong to: the running
aggregations keep no watermark, so no line is dropped for lateness. Their state holds one
row per day or per client, a size set by the calendar and the client base, not by the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termweave import schemas
from termweave.operators import clients, sales
from termweave.sources.versioned import VersionedTable
from termweave.streaming.upserts import run_each_batch, start_table_upsert

# Days after a sales day during which late lines still count.
OPEN_DAYS = 60

SECONDS_A_DAY = 86_400

DAILY = T.StructType([T.StructField("date", T.DateType()), T.StructField("ventes", T.DecimalType(38, 2))])

CLIENT_CATEGORIES = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("ventes_meuble", T.DecimalType(38, 2)),
        T.StructField("ventes_deco", T.DecimalType(38, 2)),
    ]
)


def purchase_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase lines read as a stream of arriving Parquet files, oldest files first."""
    reader = spark.readStream.schema(schemas.PURCHASES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def daily_revenue_stream(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running ``date, ventes`` over every dated line joined to the static catalogue."""
    joined = sales.sales_product_join(lines.where(F.col("date").isNotNull()), products, repeated=True)
    return sales.grouped_revenue(joined, "date", "ventes")


def client_category_stream(
    lines: DataFrame, products: DataFrame, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END
) -> DataFrame:
    """Running per-client MEUBLE and DECO revenue over the date range."""
    return sales.conditional_revenue(sales.joined_lines(lines, products, start, end, repeated=True), "client_id")


def daily_table(spark: SparkSession, root: str, buckets: int = 4) -> VersionedTable:
    """Stored daily revenue: one row per day, a few thousand at most, so few buckets."""
    return VersionedTable(spark, root, DAILY, ["date"], buckets)


def client_table(spark: SparkSession, root: str, buckets: int = 16) -> VersionedTable:
    """Stored per-client revenue: grows with the client base, so more buckets."""
    return VersionedTable(spark, root, CLIENT_CATEGORIES, ["client_id"], buckets)


def start_daily_revenue(lines: DataFrame, products: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    return start_table_upsert(daily_revenue_stream(lines, products), table, ["date"], checkpoint)


def start_client_revenue(lines: DataFrame, products: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    return start_table_upsert(client_category_stream(lines, products), table, ["client_id"], checkpoint)


def add_daily_revenue(current: DataFrame, batch_daily: DataFrame) -> DataFrame:
    """Stored days plus one batch's daily sums: matching days add up, new days are inserted.

    A day stays null only while every one of its amounts is null.
    """
    merged = current.alias("c").join(batch_daily.alias("b"), "date", "full_outer")
    a, b = F.col("c.ventes"), F.col("b.ventes")
    total = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )
    return merged.select("date", total.cast("decimal(38,2)").alias("ventes"))


def start_daily_revenue_merge(lines: DataFrame, products: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Merge each arrival batch's daily revenue into ``table`` by date, adding to days already stored.

    Each batch is aggregated on its own (no streaming state), once; the batch id is the version
    it commits, so rerunning or restarting never adds a batch twice.
    """

    def merge(batch_daily: DataFrame, batch_id: int, stream_id: str) -> None:
        table.apply(batch_id, batch_daily, lambda current: add_daily_revenue(current, batch_daily), stream_id)

    return run_each_batch(lines, merge, checkpoint, "append", lambda batch: daily_revenue_stream(batch, products))


def final_daily_revenue(lines: DataFrame, products: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """``date, ventes`` of each day once it is final: ``open_days`` whole days after the day ends, in UTC.

    A line counts if it arrives before its day closes. Every line also moves the clock on, even
    one that counts for no day: it gives a second row that carries only its time of arrival. Spark
    gives out and forgets the days that the clock has passed, so the state holds open days only.
    A line dated after its arrival counts for no day.
    """
    closes_after = F.lit((open_days + 1) * SECONDS_A_DAY)
    midnight = F.unix_date("date").cast("long") * SECONDS_A_DAY
    arrival = F.unix_seconds("ingested_at")
    sale = F.when((midnight <= arrival) & (arrival < midnight + closes_after), F.timestamp_seconds(midnight))
    no_sale = F.timestamp_seconds(F.lit(0))
    rows = F.array(
        F.struct(sale.alias("at"), sale.alias("sold")),
        F.struct(F.col("ingested_at").alias("at"), no_sale.alias("sold")),
    )
    timed = lines.select("prod_id", "prod_price", "prod_qty", F.inline(rows)).withWatermark("at", f"{open_days + 1} days")
    # Comparing with the watched column keeps this filter after the clock has seen every row.
    sold = sales.sales_product_join(timed.where(F.col("at") == F.col("sold")), products, repeated=True)
    date = F.date_from_unix_date(F.expr(f"CAST(unix_seconds(at) DIV {SECONDS_A_DAY} AS INT)"))
    return sales.grouped_revenue(sold, "at", "ventes").select(date.alias("date"), F.col("ventes").cast("decimal(38,2)").alias("ventes"))


def start_final_daily_revenue(
    lines: DataFrame, products: DataFrame, sink: str, checkpoint: str, open_days: int = OPEN_DAYS
) -> StreamingQuery:
    """Append each day's final revenue to a Parquet folder, once, and stop when all that arrived is read."""
    return (
        final_daily_revenue(lines, products, open_days)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_buying_lines_sink(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append what buying spells need of each arriving line to a Parquet folder, once each, and stop.

    ``clients.buying_spells`` over that folder gives the spells so far: a late line may extend one
    or join two, and none comes too late. The stream itself keeps no state.
    """
    return (
        clients.buying_lines(lines)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
