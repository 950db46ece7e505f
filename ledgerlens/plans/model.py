"""The ledger model: raw tables, their silver tables and the gold star schema, built lazily.

``LedgerModel`` only composes DataFrames; nothing runs until a report or a writer asks.
Each table is defined once, so a report that needs ``dim_account`` and
``fact_account_monthly`` shares their plan (and Spark reuses the common exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.operators import gold, ledger_days, silver
from ledgerlens.sources import layers
from ledgerlens.sources.raw import load_raw, read_raw


SILVER_TABLES = ("silver_district", "silver_account", "silver_disp", "silver_client", "silver_trans")
GOLD_TABLES = ("dim_date", "dim_district", "dim_client", "dim_account", "fact_transaction", "fact_account_monthly")


class LedgerModel:
    """Silver and gold tables over one set of raw tables (or over given silver tables)."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame] | None = None,
                 config: LedgerConfig = DEFAULT_CONFIG, silver_tables: dict[str, DataFrame] | None = None,
                 gold_tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = raw if raw is not None else {}
        self.config = config
        self._silver = dict(silver_tables or {})
        for name, df in (gold_tables or {}).items():
            self.__dict__[name] = df  # a stored table takes the place of its definition

    @classmethod
    def from_storage(cls, spark: SparkSession, out_dir: str, config: LedgerConfig = DEFAULT_CONFIG) -> "LedgerModel":
        """The model over tables a build wrote under ``out_dir`` (``silver/`` and ``gold/``):
        reports then read the stored facts and dimensions instead of recomputing them."""
        silver_tables = layers.scan_layer(spark, f"{out_dir}/silver", SILVER_TABLES)
        gold_tables = layers.scan_layer(spark, f"{out_dir}/gold", GOLD_TABLES, required=False)
        return cls(spark, config=config, silver_tables=silver_tables, gold_tables=gold_tables)

    @classmethod
    def from_raw_dir(cls, spark: SparkSession, raw_dir: str, tables=None,
                     config: LedgerConfig = DEFAULT_CONFIG) -> "LedgerModel":
        if tables is None:
            return cls(spark, _LazyRaw(spark, raw_dir), config)
        return cls(spark, load_raw(spark, raw_dir, tables), config)

    def _silver_or(self, name: str, build):
        if name not in self._silver:
            self._silver[name] = build()
        return self._silver[name]

    # silver -------------------------------------------------------------
    @property
    def silver_district(self) -> DataFrame:
        return self._silver_or("silver_district", lambda: silver.silver_district(self.raw["district"]))

    @property
    def silver_account(self) -> DataFrame:
        return self._silver_or("silver_account", lambda: silver.silver_account(self.raw["bank_account"], self.config))

    @property
    def silver_disp(self) -> DataFrame:
        return self._silver_or("silver_disp", lambda: silver.silver_disp(self.raw["disp"]))

    @property
    def silver_client(self) -> DataFrame:
        return self._silver_or("silver_client", lambda: silver.silver_client(self.raw["client"]))

    @property
    def silver_trans(self) -> DataFrame:
        return self._silver_or("silver_trans", lambda: silver.silver_trans(self.raw["trans"], self.config))

    @cached_property
    def ledger_days(self) -> DataFrame:
        """Account-day summary of the clean ledger, from the raw ledger when it is at hand."""
        if "silver_trans" not in self._silver and (isinstance(self.raw, _LazyRaw) or "trans" in self.raw):
            facts = ledger_days.posting_facts(self.raw["trans"], self.config)
        else:
            facts = ledger_days.posting_facts_from_silver(self.silver_trans)
        return ledger_days.account_days(facts)

    # gold ---------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.config)

    @cached_property
    def dim_district(self) -> DataFrame:
        return gold.dim_district(self.silver_district)

    @cached_property
    def dim_client(self) -> DataFrame:
        return gold.dim_client(self.silver_client, self.silver_disp, self.config)

    @cached_property
    def fact_transaction(self) -> DataFrame:
        source = self.raw["trans"] if "silver_trans" not in self._silver else self.silver_trans
        hot = gold.hot_keys(source, "account_id")
        return gold.fact_transaction(self.silver_trans, self.silver_disp, self.silver_account, hot)

    @cached_property
    def fact_account_monthly(self) -> DataFrame:
        return gold.fact_account_monthly(self.ledger_days, self.silver_disp, self.silver_account, self.config)

    @cached_property
    def account_risk_features(self) -> DataFrame:
        return gold.account_risk_features(self.silver_account, self.fact_account_monthly, self.config)

    @cached_property
    def dim_account(self) -> DataFrame:
        return gold.dim_account(self.silver_account, self.fact_account_monthly, self.config)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {"silver_district": self.silver_district, "silver_account": self.silver_account,
                "silver_disp": self.silver_disp, "silver_client": self.silver_client,
                "silver_trans": self.silver_trans}

    def gold_tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_district": self.dim_district,
                "dim_client": self.dim_client, "dim_account": self.dim_account,
                "fact_transaction": self.fact_transaction,
                "fact_account_monthly": self.fact_account_monthly}


class _LazyRaw(dict):
    """Raw tables read on first use, so a report scans only the tables it needs."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        super().__init__()
        self._spark, self._dir = spark, raw_dir

    def __missing__(self, name: str) -> DataFrame:
        df = read_raw(self._spark, self._dir, name)
        self[name] = df
        return df
