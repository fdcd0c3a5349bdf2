"""Copies of the input tables without personal data, on which the fraud rules find the same hits.

Names, passports, phones, card and account numbers become stand-ins: the first 15 characters (90 bits) of a
keyed hash (HMAC-SHA-256) in base 64. Equal values have equal stand-ins in all tables, so joins still
match. Without the secret nobody can compute them, not even by trying all card numbers. The secret is part
of the query's plan: keep plans and event logs of this job as safe as the originals.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.plans.warehouse import run_concurrently
from cardwatch.session import new_run_dir
from cardwatch.sources.tables import INPUT_TABLES, InputTables

LENGTH = 15
#: Columns with personal data that get stand-ins.
PERSONAL = ("last_name", "first_name", "patronymic", "passport_num", "passport", "phone", "account")


def stand_in(value: Column, secret: bytes) -> Column:
    """The keyed hash of a text, as 15 letters, digits, hyphens and underscores; null stays null."""
    key = hashlib.sha256(secret).digest().ljust(64, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.unhex(F.sha2(F.concat(F.lit(bytes(b ^ pad for b in key)), message), 256))

    code = F.base64(digest(0x5C, digest(0x36, value.cast("binary"))))
    return F.substring(F.translate(code, "+/", "-_"), 1, LENGTH)


def masked(table: DataFrame, secret: bytes) -> DataFrame:
    """A table with stand-ins for personal data and no dates of birth; card numbers keep their outer spaces."""
    new = {c: stand_in(F.col(c), secret) for c in PERSONAL if c in table.columns}
    if "card_num" in table.columns:
        new["card_num"] = F.regexp_replace("card_num", F.lit("(?s)[^ ](.*[^ ])?"), stand_in(F.trim("card_num"), secret))
    if "date_of_birth" in table.columns:
        new["date_of_birth"] = F.lit(None).cast("date")
    return table.withColumns(new)


def write_masked_copy(spark: SparkSession, folder: str, target: str, secret: bytes) -> None:
    """Write masked copies of the six input tables of ``folder`` into ``target``."""
    t = InputTables(spark, folder)
    run_concurrently([lambda name=name: masked(getattr(t, name), secret).write.parquet(f"{target}/{name}.parquet") for name in INPUT_TABLES])


def masked_warehouse_copy(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Copy the input tables without personal data, and return the distinct fraud hits that the copies give.

    By default the secret is random and forgotten, so two copies have nothing in common.
    """
    target = new_run_dir(spark, "masked")
    write_masked_copy(spark, folder, target, secret or secrets.token_bytes(32))
    return jobs.fraud_report_all_rules(spark, target).select("event_dt", "passport", "event_type").distinct()
