"""Which mailing a purchase belongs to, by the last message its buyer received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.sources import Tables

MONEY = "decimal(28,2)"


def last_touches(purchases: DataFrame, sends: DataFrame, days: int) -> DataFrame:
    """Purchases with ``touch``: the mailing last sent to the buyer in the ``days`` before, or NULL.

    Both sides are laid on one time line per member, cut into periods of ``days``. A message also
    enters the period after its own, so each period holds all that its purchases can look back to,
    and a member with a very long history is spread over many tasks.
    """
    length = days * 86_400_000_000
    period = F.floor(F.col("at") / F.lit(length)).cast("long")
    sent = sends.select("tenant_key", "member_id", F.unix_micros("created_at").alias("at"), F.lit(0).alias("kind"),
                        F.col("mailing_id").alias("sent_mailing")).distinct()
    sent = sent.withColumn("period", F.explode(F.array(period, period + 1)))
    bought = purchases.withColumn("at", F.unix_micros("created_at")).withColumn("kind", F.lit(1)).withColumn("period", period)
    line = Window.partitionBy("tenant_key", "member_id", "period").orderBy("at", "kind", "sent_mailing")
    last = F.last(F.when(F.col("kind") == 0, F.struct("at", "sent_mailing")), ignorenulls=True).over(
        line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = bought.unionByName(sent, allowMissingColumns=True).withColumn("last", last).where("kind = 1")
    touch = F.when(F.col("at") - F.col("last.at") <= length, F.col("last.sent_mailing"))
    return both.withColumn("touch", touch).select(*purchases.columns, "touch")


def mailing_last_touch(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT, days: int = 7) -> DataFrame:
    """Purchases and revenue per mailing by last touch, beside the platform's own attribution."""
    t = Tables(spark, base_dir, config)
    purchases = t.latest_purchases("tenant_key", "member_id", "created_at", "paid_amount", "mailing_id").where(
        (F.col("paid_amount") > 0) & F.col("member_id").isNotNull())
    sends = t.mailing_sends().where(F.col("delivered") & F.col("created_at").isNotNull())
    touched = last_touches(purchases, sends, days)
    credited = touched.withColumn("credited", F.explode(F.array_distinct(F.array_compact(F.array("touch", "mailing_id")))))
    by_touch = F.coalesce(F.col("touch") == F.col("credited"), F.lit(False))
    by_platform = F.coalesce(F.col("mailing_id") == F.col("credited"), F.lit(False))

    def revenue(which):
        return F.coalesce(F.sum(F.when(which, F.col("paid_amount"))), F.lit(0)).cast(MONEY)

    return credited.groupBy("tenant_key", F.col("credited").alias("mailing_id")).agg(
        F.count_if(by_touch).alias("touched"), revenue(by_touch).alias("touched_revenue"),
        F.count_if(by_platform).alias("attributed"), revenue(by_platform).alias("attributed_revenue"),
        F.count_if(by_touch & by_platform).alias("agreed"))
