"""Configuration resolved once per job: settings, the minimum settlement and payer details."""

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsweep.errors import SettingError
from tillsweep.functions.accounts import account_validation_error
from tillsweep.functions.money import to_cents


class Settings:
    """The active rows of the settings table. Kinds, codes and the flag `Y` are case-sensitive."""

    def __init__(self, parameters_df: DataFrame):
        active_df = parameters_df.where(col("active") == "Y").select(
            "kind", "code", "value"
        )
        self._values = defaultdict(set)
        for kind, code, value in active_df.collect():
            self._values[kind, code].add(value)

    def value(self, code: str, kind: str = "VARIABLE") -> str | None:
        """Return a setting's single active value. Duplicates with the same value are allowed."""
        values = self._values[kind, code]
        if len(values) != 1:
            reason = (
                "has conflicting active values" if values else "has no active value"
            )
            raise SettingError(f"setting {kind}/{code} {reason}")
        return next(iter(values))

    def output_folder(self, root: str) -> str:
        """Resolve OUTPUT_DIRECTORY, the folder for bank files and reports, under `root`."""
        name = self.value("OUTPUT_DIRECTORY", kind="DIRECTORY")
        if not (name or "").strip("/ "):
            raise SettingError("setting DIRECTORY/OUTPUT_DIRECTORY names no folder")
        if ".." in name.split("/"):
            raise SettingError(f"OUTPUT_DIRECTORY '{name}' leads out of {root}")
        return f"{root}/{name.strip('/')}"


@dataclass(frozen=True)
class Payer:
    """The paying organisation and the values that identify it to its bank."""

    org_id: int
    bsb: str
    account_nr: str
    title: str | None
    trace: str | None
    remitter: str | None
    gst: str | None


def read_payer(organisations_df: DataFrame, settings: Settings) -> Payer:
    """Look up the payer by the ORGID setting. It must exist and have valid bank details."""
    org_id = settings.value("ORGID")
    if not re.fullmatch(r" *-?[0-9]{1,18} *", org_id or ""):
        raise SettingError(f"setting ORGID is not an organisation number: {org_id!r}")
    matches = (
        organisations_df.where(col("org_id") == int(org_id))
        .withColumn("problem", account_validation_error())
        .collect()
    )
    if len(matches) != 1:
        raise SettingError(f"payer {org_id} matches {len(matches)} organisations")
    payer = matches[0]
    if payer.problem:
        raise SettingError(f"payer {org_id} has unusable bank details: {payer.problem}")
    return Payer(
        org_id=payer.org_id,
        bsb=payer.bsb,
        account_nr=payer.account_nr,
        title=payer.title,
        trace=settings.value("TRACE"),
        remitter=settings.value("REMITTER"),
        gst=settings.value("GST"),
    )


def read_minimum_cents(reference_values_df: DataFrame) -> int:
    """Return the minimum settlement in cents. The DMIN reference value is stored in dollars."""
    matches = (
        reference_values_df.where(col("reference_id") == "DMIN")
        .select("value", to_cents(col("value")).alias("cents"))
        .collect()
    )
    if len(matches) != 1:
        raise SettingError(f"minimum DMIN has {len(matches)} values")
    value, cents = matches[0]
    if cents is None or cents < 0:
        raise SettingError(
            f"minimum DMIN is not a whole, non-negative number of cents: {value!r}"
        )
    return cents
