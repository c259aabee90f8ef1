"""The published warehouse: tables by versions.

A version is one small file that names the folders of every table and the deliveries they hold.
Data folders are never changed once written, and writing the next version's file is what
publishes a load, so readers see all of its tables or none. Earlier versions stay readable.
One job may publish at a time; a second one fails.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.files import names, read_text, write_new


@dataclass(frozen=True)
class Version:
    """Folders of each table, below the warehouse's own, and the digests of the deliveries in them."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()


class Warehouse:
    """The versions in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def version(self, number: int | None = None) -> Version:
        """A version by number, by default the latest; number 0, without tables, if nothing is published."""
        found = [int(n[:-5]) for n in names(self.spark, f"{self.folder}/versions") if n.endswith(".json")]
        number = max(found, default=0) if number is None else number
        if not number:
            return Version()
        content = json.loads(read_text(self.spark, f"{self.folder}/versions/{number}.json"))
        return Version(number, content["tables"], tuple(content["deliveries"]))

    def new_folder(self) -> str:
        """A fresh place for a load's tables, below the warehouse's folder."""
        return f"data/{uuid.uuid4().hex}"

    def publish(self, version: Version) -> None:
        """Make ``version`` the latest. Fails if another job has published that number."""
        content = json.dumps({"tables": version.tables, "deliveries": version.deliveries}, indent=1)
        write_new(self.spark, f"{self.folder}/versions/{version.number}.json", content)

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """A published table, by default in its latest version."""
        version = version or self.version()
        return self.spark.read.parquet(*[f"{self.folder}/{f}" for f in version.tables[name]])

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """All published tables of one version."""
        version = version or self.version()
        return {name: self.table(name, version) for name in version.tables}
