"""The warehouse's tables, stored as Parquet under one root folder.

Tables come in two kinds:

* Replaced tables (staging, history dimensions, watermarks, derived lookups)
  are written as a new version folder ``v=<n>`` next to the old ones; a version
  counts once its ``_SUCCESS`` marker exists, and readers take the newest
  complete version. A crash in the middle of a write leaves the previous
  version in force, and nothing is ever rewritten in place.
* Appended tables (facts, the fraud report, the file ledger) only grow, but for marts, whose changed days are replaced. Every
  append is computed so that replaying it adds nothing: facts are inserted if
  absent, report rows beyond those already reported, ledger rows for files not
  yet listed.

Transaction facts and report rows are partitioned by day, so rules that look
at the days since the watermark read only those partitions.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.session import small_table

# Schemas of the warehouse tables, in Spark DDL.
SCHEMAS = {
    "stg_transactions": "transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), "
                        "card_num string, oper_type string, oper_result string, terminal string",
    "batch_transactions": "transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), "
                          "card_num string, oper_type string, oper_result string, terminal string, file_date date",
    "stg_terminals": "terminal_id string, terminal_type string, terminal_city string, "
                     "terminal_address string, date date",
    "stg_blacklist": "date date, passport string",
    "stg_clients": "client_id string, last_name string, first_name string, patronymic string, "
                   "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
                   "create_dt timestamp_ntz, update_dt timestamp_ntz",
    "stg_accounts": "account string, valid_to date, client string, create_dt timestamp_ntz, "
                    "update_dt timestamp_ntz",
    "stg_cards": "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz",
    "dim_terminals": "terminal_id string, terminal_type string, terminal_city string, "
                     "terminal_address string, effective_from date, effective_to date, deleted_flg boolean",
    "dim_clients": "client_id string, last_name string, first_name string, patronymic string, "
                   "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
                   "effective_from date, effective_to date, deleted_flg boolean",
    "dim_accounts": "account_num string, valid_to date, client string, effective_from date, "
                    "effective_to date, deleted_flg boolean",
    "dim_cards": "cards_num string, account_num string, effective_from date, effective_to date, "
                 "deleted_flg boolean",
    "fact_transactions": "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
                         "amt decimal(18,2), oper_result string, terminal string, file_date date, "
                         "trans_day date",
    "fact_blacklist": "passport_num string, entry_dt date, file_date date",
    "fact_terminal_cities": "terminal_id string, terminal_city string, file_date date",
    "rep_fraud": "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
                 "report_dt timestamp_ntz, event_day date",
    "meta_watermarks": "table_name string, max_update_dt timestamp_ntz",
    "meta_ledger": "file_name string, feed string, business_date date, run_no bigint",
    "quarantine_transactions": "transaction_id string, source_file string, reason string",
    "sink_transactions": "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
                         "amt decimal(18,2), oper_result string, terminal string",
    "meta_reported": "file_name string",
    "meta_landed": "file_name string, feed string, business_date date, path string",
    "rep_provisional": "event_dt timestamp_ntz, passport string, fio string, phone string, "
                       "event_type string, report_dt timestamp_ntz, event_day date",
    "meta_provisional": "files bigint",
    "rep_recheck": "event_dt timestamp_ntz, passport string, fio string, phone string, "
                   "event_type string, report_dt timestamp_ntz, event_day date",
    "mart_turnover": "day date, city string, oper_type string, transactions bigint, rejected bigint, amount decimal(28,2)",
    "fact_corrected": "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
                      "amt decimal(18,2), oper_result string, terminal string",
    "fact_replaced": "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
                     "amt decimal(18,2), oper_result string, terminal string",
    "stream_chain_flags": "card_key string, transaction_id string, transaction_date timestamp_ntz",
    "stream_city_hits": "event_dt timestamp_ntz, passport string, fio string, phone string, "
                        "event_type string, report_dt timestamp_ntz",
    "lk_owners": "card_key string, card_num string, account string, client_id string, valid_to date, "
                 "passport_num string, passport_valid_to date, fio string, phone string",
}
APPENDED = {"fact_transactions": ["trans_day"], "fact_blacklist": [], "rep_fraud": ["event_day"], "rep_recheck": ["event_day"],
            "meta_ledger": [], "quarantine_transactions": [], "sink_transactions": [],
            "meta_landed": [], "stream_city_hits": [], "meta_reported": [], "fact_terminal_cities": [],
            "mart_turnover": ["day"], "fact_replaced": []}
REPLACED = [n for n in SCHEMAS if n not in APPENDED]
# Tables of the nightly job (the others serve single jobs and streams).
NIGHTLY_TABLES = ("dim_terminals", "dim_clients", "dim_accounts", "dim_cards", "fact_transactions",
                  "fact_blacklist", "fact_terminal_cities", "rep_fraud", "meta_watermarks", "meta_ledger", "meta_reported",
                  "lk_owners")


class Warehouse:
    """Reads and writes the warehouse tables under ``root`` (a shared folder URI or path).

    ``schemas`` adds tables to those of the nightly job; the ones in ``appended`` only grow, the others
    are replaced. ``names`` maps tables to the names that they are stored under, where these differ.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None, appended: tuple = (),
                 names: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = SCHEMAS | (schemas or {})
        self.appended = APPENDED | {name: [] for name in appended}
        self.names = names or {}
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        # Complete versions per replaced table; one writer per warehouse is assumed,
        # so the listing is read once and then kept up to date by this object.
        self._known_versions = {}
        # Suffix of this warehouse's session views (staging tables).
        self.token = uuid.uuid4().hex[:8]

    # -------------------------------------------------------------- paths and versions

    def path(self, name: str) -> str:
        return f"{self.root}/{self.names.get(name, name)}"

    def columns(self, name: str) -> list:
        """The column names of a table."""
        return [column.split(" ")[0] for column in self.schemas[name].split(", ")]

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _versions(self, name: str) -> list:
        if name in self._known_versions:
            return self._known_versions[name]
        base = self._Path(self.path(name))
        out = []
        if self._fs.exists(base):
            for st in self._fs.listStatus(base):
                n = st.getPath().getName()
                if n.startswith("v=") and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.append(int(n[2:]))
        self._known_versions[name] = sorted(out)
        return self._known_versions[name]

    def _published(self, name: str, version: int) -> None:
        self._known_versions[name] = sorted(self._versions(name) + [version])

    def exists(self, name: str) -> bool:
        if name in self.appended:
            return self._exists(f"{self.path(name)}/_SUCCESS")
        return bool(self._versions(name))

    # -------------------------------------------------------------- create, read, write

    def create_tables(self, names=NIGHTLY_TABLES) -> None:
        """Create the nightly job's missing tables; existing tables are left as they are.

        The tables are independent, so they are written by concurrent jobs.
        """
        missing = [n for n in names if not self.exists(n)]
        run_concurrently([lambda n=n: self.create(n) for n in missing])

    def read(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        if name in self.appended:
            return self.spark.read.schema(schema).parquet(self.path(name))
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/v={versions[-1]}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of a replaced table and return it read back.

        Reading the written version back cuts the lineage, so a loop of merges
        never grows its plan.
        """
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 0
        cols = self.columns(name)
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path(name)}/v={nxt}")
        self._published(name, nxt)
        return self.read(name)

    def replace_all(self, tables: dict) -> None:
        """Write new versions of several replaced tables, publishing them only when all are written.

        Each table is first written to a pending folder that readers ignore; the
        pending folders are renamed to their version names once every write
        succeeded, so a failure in any table leaves all of them unchanged.
        """
        token = uuid.uuid4().hex[:12]
        pending = {}
        for name, df in tables.items():
            cols = self.columns(name)
            path = f"{self.path(name)}/_pending-{token}"
            df.select(*cols).write.mode("overwrite").parquet(path)
            pending[name] = path
        for name, path in pending.items():
            versions = self._versions(name)
            nxt = (versions[-1] + 1) if versions else 0
            self._fs.rename(self._Path(path), self._Path(f"{self.path(name)}/v={nxt}"))
            self._published(name, nxt)

    def append(self, name: str, df: DataFrame, skip_empty: bool = False) -> None:
        """Append rows to an appended table, binding columns by name.

        Callers pass only rows that are new. With ``skip_empty`` an empty batch
        writes nothing at all.
        """
        cols = self.columns(name)
        if skip_empty and df.isEmpty():
            return
        df.select(*cols).write.mode("append").partitionBy(*self.appended[name]).parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace just those partitions of an appended table that ``df`` has rows of.

        Only for tables that can be computed again: a run that dies here may leave some of them unreplaced.
        """
        (df.select(*self.columns(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.appended[name]).parquet(self.path(name)))

    def create(self, *names: str) -> None:
        """Create the named tables if they are missing: empty, or seeded for the watermarks."""
        for name in names:
            if self.exists(name):
                continue
            empty = small_table(self.spark, [], self.schemas[name])
            if name == "meta_watermarks":
                empty = seed_watermarks(self.spark)
            if name in self.appended:
                empty.write.mode("append").partitionBy(*self.appended[name]).parquet(self.path(name))
            else:
                self.replace(name, empty)

    # -------------------------------------------------------------- typed accessors

    def transactions_since(self, since: _dt.datetime | None) -> DataFrame:
        """Transaction facts at or after ``since``, reading only the day partitions from its day on."""
        facts = self.read("fact_transactions")
        if since is None:
            return facts
        return facts.where((F.col("trans_day") >= F.lit(since.date()))
                           & (F.col("trans_date") >= F.lit(since).cast("timestamp_ntz")))

    def watermark(self, table_name: str) -> _dt.datetime | None:
        rows = self.read("meta_watermarks").where(F.col("table_name") == table_name).agg(
            F.max("max_update_dt")).collect()
        return rows[0][0] if rows else None


def run_concurrently(steps) -> list:
    """Run independent Spark actions from a few threads; the first error is raised.

    Small per-day writes are dominated by fixed job overhead, so writing
    independent tables concurrently shortens a day without changing its result.
    """
    from concurrent.futures import ThreadPoolExecutor
    steps = list(steps)
    if len(steps) <= 1:
        return [s() for s in steps]
    with ThreadPoolExecutor(max_workers=min(4, len(steps))) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]


def seed_watermarks(spark: SparkSession) -> DataFrame:
    """One watermark row per staging table at the seed, 1900-01-01 00:00."""
    return small_table(spark, [(t, config.WATERMARK_SEED) for t in config.WATERMARK_TABLES],
                       SCHEMAS["meta_watermarks"])


def add_missing_watermarks(meta: DataFrame, spark: SparkSession) -> DataFrame:
    """Seed rows for staging tables that have no watermark yet; existing rows stay."""
    missing = seed_watermarks(spark).join(meta.select("table_name"), "table_name", "left_anti")
    return meta.unionByName(missing)


def advance_watermark(meta: DataFrame, table_name: str, business_date: _dt.date) -> DataFrame:
    """Move one table's watermark on to a business date at midnight, never back; other rows are untouched."""
    ts = F.lit(_dt.datetime.combine(business_date, _dt.time())).cast("timestamp_ntz")
    return meta.select("table_name", F.when(F.col("table_name") == table_name, F.greatest("max_update_dt", ts))
                       .otherwise(F.col("max_update_dt")).alias("max_update_dt"))
