"""Keep revenue per loyalty mechanic current as purchases, mailings and promo codes arrive in any order.

The three folders are read as one stream. A purchase that names a mailing or promo code which has not
arrived yet counts without that label, and its week is noted as waiting for it. When the missing row comes,
the weeks that wait for it are computed anew, as are the weeks of newly arrived purchases. Other weeks
are neither read nor written.

A batch that is replayed after a crash writes the same folders again, so restarts neither lose nor double
count. Copies of a purchase share its event time and thereby its week, where they count once. Of a
mailing or promo code that arrives again, the first delivery counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import business_date, since_business_day
from tenantflow.plans.commerce import MODULES_SINCE, module_revenue
from tenantflow.sources import Tables
from tenantflow.sources.tables import SCHEMAS
from tenantflow.streaming.rollups import replace_parts, week_of

# What a purchase can name: the table, its key and the column that decides the label.
NAMED = {"promo_codes": ("promo_code_id", "code_type"), "mailings": ("mailing_id", "type")}
KNOWN = "name string, id bigint, tenant_key string, kind int"
WAITING = "name string, id bigint, week date"


def _stream(spark: SparkSession, folders: dict[str, str], files_per_batch: int | None) -> DataFrame:
    out = None
    for name in ("purchases", *NAMED):
        reader = spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        rows = reader.parquet(folders[name])
        if name == "purchases":
            part = rows.select(F.struct("*").alias("purchase"), F.lit(None).cast(f"struct<{KNOWN.replace(' ', ':').replace(',:', ',')}>").alias("named"))
        else:
            key, kind = NAMED[name]
            part = rows.select(F.lit(None).cast(SCHEMAS["purchases"]).alias("purchase"),
                               F.struct(F.lit(name).alias("name"), F.col(key).alias("id"), "tenant_key", F.col(kind).alias("kind")).alias("named"))
        out = part if out is None else out.unionByName(part)
    return out


def run_module_revenue(spark: SparkSession, base_dir: str, folders: dict[str, str], work_dir: str,
                       config: ReportConfig = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Take in what has arrived in ``folders`` and return the current revenue per tenant, day and mechanic.

    ``folders`` names those of purchases, mailings and promo_codes; tenants are read from ``base_dir``.
    ``work_dir`` holds the checkpoint and all that is kept between runs.
    """
    landed, known, waiting, table = (os.path.join(work_dir, n) for n in ("landed", "known", "waiting", "table"))
    offset = config.day_offset_hours
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("purchases", *NAMED)}
    schema = module_revenue(*empty.values()).schema

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def kept(path: str, columns: str) -> DataFrame:
            return session.read.schema(f"{columns}, batch_id bigint").parquet(path).where(F.col("batch_id") <= batch_id)

        def keep(df: DataFrame, path: str) -> None:
            df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

        keep(batch.where("named is not null").select("named.*"), known)
        bought = (batch.where("purchase is not null").select("purchase.*")
                  .withColumns({"week": week_of(business_date("created_at", offset)), "batch_id": F.lit(batch_id).cast("bigint")})
                  .where(since_business_day("created_at", MODULES_SINCE, offset)))
        replace_parts(bought, landed, "week", "batch_id")
        # What follows reads a few columns of the landed rows; keeping the batch would hold each of its files whole in one task.
        stored = session.read.schema(bought.schema).parquet(landed)
        bought = stored.where(F.col("batch_id") == batch_id)

        named = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(key).alias("id")) for n, (key, _) in NAMED.items()])).alias("n")
        missing = (bought.select("week", named).select("n.*", "week").where("id is not null").distinct()
                   .join(kept(known, KNOWN), ["name", "id"], "left_anti"))
        keep(missing, waiting)
        arrived = kept(known, KNOWN).where(F.col("batch_id") == batch_id).select("name", "id")
        reopened = kept(waiting, WAITING).join(arrived, ["name", "id"], "left_semi").select("week")
        # One row per week at most; Spark prunes the landed folders by it.
        touched = bought.select("week").union(reopened).distinct().withColumnRenamed("week", "w")
        current = stored.join(F.broadcast(touched), F.col("week") == F.col("w"), "left_semi").drop("week", "batch_id")

        tenants = Tables(session, base_dir, config).tenant_keys()
        first = (kept(known, KNOWN).groupBy("name", "id").agg(F.min_by(F.struct("tenant_key", "kind"), "batch_id").alias("k"))
                 .select("name", "id", "k.*").join(tenants, "tenant_key", "left_semi"))
        dimensions = [first.where(F.col("name") == n).select(F.col("id").alias(key), F.col("kind").alias(kind)) for n, (key, kind) in NAMED.items()]
        purchases = current.dropDuplicates(["purchase_id"]).join(tenants, "tenant_key", "left_semi")
        totals = module_revenue(purchases, *dimensions, offset)
        replace_parts(totals.withColumn("week", week_of(F.col("dt"))), table, "week")

    for path, columns in ((known, KNOWN), (waiting, WAITING)):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(os.path.join(path, "batch_id=-1"))
    (_stream(spark, folders, files_per_batch).writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
     .foreachBatch(update).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(schema).parquet(table).select(*schema.names)
