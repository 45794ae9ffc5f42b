"""Raw tables: declared schemas, loading and the standard clean-up of copies.

Each table is one Parquet dataset under a base folder. Reading with a declared
schema keeps column pruning and filter pushdown intact and makes schema drift
fail loudly instead of silently changing types.

``Tables`` memoizes the cleaned inputs and the derived hub marts of one build, so
a report that needs the ledger several times gets the same DataFrame object and
Spark can reuse its exchanges.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import since_business_day
from tenantflow.session import checkpoint_dir

MONEY = T.DecimalType(18, 2)
TS = T.TimestampType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tenants": _schema(
        ("tenant_key", T.StringType()), ("name", T.StringType()), ("status", T.IntegerType()),
        ("created_at", TS), ("discontinued_at", TS), ("default_country", T.StringType()),
        ("is_test", T.BooleanType()), ("settings", T.StringType()), ("extra_fields", T.StringType()),
        ("features", T.StringType()), ("balance", MONEY), ("sms_price", MONEY), ("viber_price", MONEY),
    ),
    "tenant_status_log": _schema(
        ("tenant_key", T.StringType()), ("created_at", TS), ("status", T.IntegerType()),
    ),
    "tenant_settings_log": _schema(
        ("tenant_key", T.StringType()), ("created_at", TS), ("settings", T.StringType()),
    ),
    "tenant_price_log": _schema(
        ("tenant_key", T.StringType()), ("created_at", TS),
        ("price_per_client", T.StringType()), ("price_options", T.StringType()),
    ),
    "charges": _schema(
        ("tenant_key", T.StringType()), ("billed_at", TS), ("operation", T.IntegerType()),
        ("billing_amount", MONEY), ("stat_amount", MONEY), ("mailing_id", T.LongType()),
        ("loaded_at", TS),
    ),
    "deposits": _schema(
        ("tenant_key", T.StringType()), ("created_at", TS), ("amount", MONEY),
    ),
    "members": _schema(
        ("member_id", T.LongType()), ("tenant_key", T.StringType()), ("created_at", TS),
        ("updated_at", TS), ("is_deleted", T.BooleanType()), ("tz_offset_hours", T.IntegerType()),
        ("issuer_shop_id", T.LongType()),
    ),
    "promo_codes": _schema(
        ("promo_code_id", T.LongType()), ("tenant_key", T.StringType()), ("code", T.StringType()),
        ("code_type", T.IntegerType()), ("discount_amount", MONEY), ("created_at", TS),
        ("is_deleted", T.BooleanType()),
    ),
    "purchases": _schema(
        ("purchase_id", T.LongType()), ("tenant_key", T.StringType()), ("member_id", T.LongType()),
        ("created_at", TS), ("paid_amount", MONEY), ("offer_discount", MONEY),
        ("promo_code_discount", MONEY), ("bonuses_discount", MONEY), ("bonuses_applied", MONEY),
        ("bonuses_collected", MONEY), ("mailing_id", T.LongType()), ("promo_code_id", T.LongType()),
        ("offer_lines", T.ArrayType(T.StructType([
            T.StructField("offer_id", T.LongType(), True),
            T.StructField("amount", MONEY, True),
        ]), True)),
        ("loaded_at", TS),
    ),
    "gift_cards": _schema(
        ("gift_card_id", T.LongType()), ("tenant_key", T.StringType()), ("name", T.StringType()),
        ("created_at", TS), ("is_deleted", T.BooleanType()),
    ),
    "gift_card_uses": _schema(
        ("tenant_key", T.StringType()), ("gift_card_id", T.LongType()), ("purchase_id", T.LongType()),
    ),
    "mailings": _schema(
        ("mailing_id", T.LongType()), ("tenant_key", T.StringType()), ("name", T.StringType()),
        ("type", T.IntegerType()), ("trigger_type", T.IntegerType()), ("created_at", TS),
        ("scheduled_at", TS), ("recipients", T.StringType()), ("channels", T.StringType()),
        ("bonuses", MONEY), ("promo_code_id", T.LongType()), ("sms_body", T.StringType()),
        ("is_active", T.BooleanType()), ("is_deleted", T.BooleanType()),
    ),
    "mailing_sends": _schema(
        ("tenant_key", T.StringType()), ("mailing_id", T.LongType()), ("member_id", T.LongType()),
        ("created_at", TS), ("delivered", T.BooleanType()), ("opened_at", TS),
        ("unsubscribed", T.BooleanType()),
    ),
    "tenant_tariffs": _schema(
        ("tenant_key", T.StringType()), ("tariff_id", T.LongType()), ("tariff_name", T.StringType()),
        ("valid_from", T.DateType()), ("valid_to", T.DateType()), ("created_at", TS),
    ),
    "tariff_components": _schema(
        ("component_id", T.LongType()), ("tariff_id", T.LongType()), ("tenant_key", T.StringType()),
        ("module", T.StringType()), ("valid_from", T.DateType()), ("valid_to", T.DateType()), ("created_at", TS),
        ("prices", T.ArrayType(_schema(
            ("price_id", T.LongType()), ("created_at", TS), ("members_from", T.LongType()), ("members_to", T.LongType()),
            ("price", MONEY), ("price_per_member", MONEY), ("discount_amount", MONEY), ("discount_type", T.IntegerType()),
        ))),
    ),
    "operator_audit": _schema(
        ("tenant_key", T.StringType()), ("operator_id", T.LongType()), ("operator_roles", T.StringType()),
        ("created_at", TS), ("operation", T.StringType()), ("entity", T.StringType()),
        ("entity_id", T.LongType()),
    ),
}

# When a row of the ledger's logs became known.
ARRIVALS = {"charges": "loaded_at", "deposits": "created_at", "tenant_status_log": "created_at", "tenant_settings_log": "created_at"}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table: ``<base>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Cleaned inputs of one report build, memoized by name.

    Clean-up rules applied once here:

    * test tenants are removed everywhere (``tenants.is_test``);
    * identical status, settings and deposit rows count once;
    * re-delivered charges (equal except ``loaded_at``) count once;
    * purchases count once per ``purchase_id``;
    * identical mailing sends are kept (distinct counts remove them where needed).
    """

    def __init__(self, spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                 paths: dict[str, str] | None = None, only_tenants: DataFrame | None = None,
                 money_since: dt.date | None = None, known_before: dt.date | None = None):
        """``paths`` overrides the location of single tables (for example, folders fed
        by a stream); ``only_tenants`` (a DataFrame with ``tenant_key``) restricts
        every input to those tenants, as when recomputing the tenants a change hit.
        ``money_since`` is the first business day whose charges and deposits are needed.
        ``known_before`` hides what arrived on that business day or later, to see the ledger as it was.
        """
        self.spark = spark
        self.base_dir = base_dir
        self.config = config
        self.paths = dict(paths or {})
        self.only_tenants = only_tenants
        self.money_since = money_since
        self.known_before = known_before
        self._memo: dict[str, DataFrame] = {}

    def memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def hub(self, name: str, build: Callable[[], DataFrame], published: str | None = None) -> DataFrame:
        """Memoize a hub mart that many plans read, and cut its lineage.

        The mart is computed once and checkpointed into the session's shared
        checkpoint folder (``spark.checkpoint.dir``; a temporary folder only where the
        session names none). Every later plan reads those files instead of
        re-planning, and possibly recomputing, the mart in each of its branches,
        and a lost executor costs a re-read, not a recomputation. With
        ``config.hub_buckets`` set, the mart is written instead as a table bucketed
        and sorted by tenant under that folder, so windows by tenant read it
        without a shuffle.

        When the config names a ``hub_dir`` and the mart was published there under
        the name ``published`` (restricted to ``only_tenants`` when given), it is read
        from there instead: one build serves every report of a refresh.
        """
        def materialize() -> DataFrame:
            if published and self.config.hub_dir:
                stored = self.spark.read.parquet(os.path.join(self.config.hub_dir, published)).drop("month")
                if self.only_tenants is not None:
                    stored = stored.join(self.only_tenants.select("tenant_key").distinct(), "tenant_key", "left_semi")
                return stored
            root = checkpoint_dir(self.spark, fallback=lambda: tempfile.mkdtemp(prefix="tenantflow-checkpoints-"))
            if self.config.hub_buckets:
                table = f"tenantflow_hub_{name}_{uuid.uuid4().hex}"
                df = build()
                order = [c for c in ("tenant_key", "dt") if c in df.columns]
                (df.write.option("path", os.path.join(root, "hubs", table))
                 .bucketBy(self.config.hub_buckets, "tenant_key").sortBy(*order).saveAsTable(table))
                return self.spark.table(table)
            df = build().persist(StorageLevel.MEMORY_AND_DISK)
            # The eager checkpoint runs one job and writes the files from the persisted
            # blocks; without them the plan would be computed a second time to write.
            out = df.checkpoint(eager=True)
            df.unpersist()
            return out
        return self.memo(name, materialize)

    def wanted(self, time_col: str) -> Column:
        """Whether a charge or deposit is dated late enough to be needed; the bound reaches the scan."""
        if self.money_since is None:
            return F.lit(True)
        return since_business_day(time_col, self.money_since, self.config.day_offset_hours)

    def raw(self, name: str) -> DataFrame:
        def build() -> DataFrame:
            if name in self.paths:
                rows = self.spark.read.schema(SCHEMAS[name]).parquet(self.paths[name])
            else:
                rows = read_table(self.spark, self.base_dir, name)
            if self.known_before and name in ARRIVALS:
                return rows.where(~since_business_day(ARRIVALS[name], self.known_before, self.config.day_offset_hours))
            return rows
        return self.memo(f"raw:{name}", build)

    # -- tenants ---------------------------------------------------------------
    def tenants(self) -> DataFrame:
        """Non-test tenants (restricted to ``only_tenants`` when given)."""
        def build() -> DataFrame:
            df = self.raw("tenants").filter(~F.coalesce(F.col("is_test"), F.lit(False)))
            if self.only_tenants is not None:
                df = df.join(self.only_tenants.select("tenant_key").distinct(), "tenant_key", "left_semi")
            return df
        return self.memo("tenants", build)

    def tenant_keys(self) -> DataFrame:
        """Keys of the non-test tenants (one row each)."""
        return self.memo("tenant_keys", lambda: self.tenants().select("tenant_key"))

    def _reported(self, df: DataFrame) -> DataFrame:
        # Semi-join to the tenant dimension: test tenants drop out. The dimension is
        # small, so Spark broadcasts it when its measured size is under the broadcast
        # threshold; otherwise AQE splits the hot tenant's partitions (skew join).
        return df.join(self.tenant_keys(), "tenant_key", "left_semi")

    def status_log(self) -> DataFrame:
        return self.memo("status_log", lambda: self._reported(self.raw("tenant_status_log").distinct()))

    def settings_log(self) -> DataFrame:
        return self.memo("settings_log", lambda: self._reported(self.raw("tenant_settings_log").distinct()))

    def price_log(self) -> DataFrame:
        return self.memo("price_log", lambda: self._reported(self.raw("tenant_price_log").distinct()))

    def tenant_tariffs(self) -> DataFrame:
        return self.memo("tenant_tariffs", lambda: self._reported(self.raw("tenant_tariffs").distinct()))

    # -- billing ---------------------------------------------------------------
    def charges(self) -> DataFrame:
        """Charges of reported tenants, re-delivered copies once."""
        def build() -> DataFrame:
            raw = self.raw("charges")
            keys = [c for c in raw.columns if c != "loaded_at"]
            return self._reported(raw.dropDuplicates(keys).drop("loaded_at"))
        return self.memo("charges", build)

    def deposits(self) -> DataFrame:
        return self.memo("deposits", lambda: self._reported(self.raw("deposits").distinct()))

    # -- members and commerce -----------------------------------------------------
    def members(self) -> DataFrame:
        return self.memo("members", lambda: self._reported(self.raw("members")))

    def promo_codes(self) -> DataFrame:
        return self.memo("promo_codes", lambda: self._reported(self.raw("promo_codes")))

    def purchases(self) -> DataFrame:
        """Purchases of reported tenants, once per ``purchase_id``.

        Copies differ in ``loaded_at`` alone. With ``created_at`` among the keys, a report's
        bounds on it reach the scan instead of waiting until copies are removed.
        """
        return self.memo(
            "purchases",
            lambda: self._reported(self.raw("purchases").dropDuplicates(["purchase_id", "created_at"]).drop("loaded_at")),
        )

    def keep_purchases(self) -> None:
        """Read and clean the purchases once for all parts of this build.

        Removing copies shuffles the largest table. Each part would do it again otherwise, as each reads other columns.
        """
        cleaned = self.purchases()
        self._memo["purchases"] = self.hub("kept_purchases", lambda: cleaned)

    def latest_purchases(self, *columns: str) -> DataFrame:
        """``purchase_id`` and ``columns`` of reported tenants' purchases, as last delivered."""
        last = self.raw("purchases").groupBy("purchase_id").agg(F.max_by(F.struct(*columns), "loaded_at").alias("last"))
        return self._reported(last.select("purchase_id", *[F.col(f"last.{c}") for c in columns]))

    def mailings(self) -> DataFrame:
        return self.memo("mailings", lambda: self._reported(self.raw("mailings")))

    def mailing_sends(self) -> DataFrame:
        return self.memo("mailing_sends", lambda: self._reported(self.raw("mailing_sends")))

    def operator_audit(self) -> DataFrame:
        return self.memo("operator_audit", lambda: self._reported(self.raw("operator_audit")))
