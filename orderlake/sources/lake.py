"""Folder layout of the bronze, silver and gold tables under one root.

A table that rebuilds replace as a whole has two folders. A rebuild fills the
one that isn't in use and then, in one small write, notes it as the current one:
readers find the old rows until the new ones are complete, and a failed rebuild
changes nothing for them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderlake.session import fresh_dir

# table name -> layer
LAYERS = {
    "raw_orders": "bronze",
    "quarantine_event_lines": "bronze",
    "quarantine_messages": "bronze",
    "orders_cleaned": "silver",
    "order_history": "silver",
    "dim_products": "gold",
    "fact_orders": "gold",
    "agg_daily_sales": "gold",
    "daily_customers": "gold",
    "load_profiles": "gold",
    "ai_enriched_reviews": "gold",
    "ai_enriched_reviews_export": "exports",
}

#: Tables with two folders.
REPLACED = frozenset({
    "orders_cleaned", "order_history", "dim_products", "fact_orders", "agg_daily_sales", "ai_enriched_reviews",
    "ai_enriched_reviews_export", "quarantine_event_lines", "review_audits", "sales_changes", "daily_customers", "load_profiles",
})
#: Those of them that also get a name in the session's catalogue, if the lake has a database there.
NAMED = ("orders_cleaned", "order_history", "dim_products", "fact_orders", "agg_daily_sales", "ai_enriched_reviews")
SWITCHES = "table string, folder string, number long"


@dataclass(frozen=True)
class Lake:
    root: str
    #: The layer folder of each table; tables without one go to `work`.
    layers: Mapping[str, str] = field(default_factory=lambda: LAYERS)
    #: The database whose views name the current rows of rebuilt tables.
    database: str | None = None

    def path(self, table: str) -> str:
        """The folder with the table's current rows."""
        base = f"{self.root}/{self.layers.get(table, 'work')}/{table}"
        return base + (self._switched(table)[0] if table in REPLACED else "")

    def spare_path(self, table: str) -> str:
        """The other folder of a replaced table: the one for its next rows, until then with its last ones."""
        current = self._switched(table)[0]
        return self.path(table).removesuffix(current) + ("-b" if current == "" else "")

    def switch(self, table: str) -> None:
        """Make the rows in the spare folder the current ones."""
        current, number = self._switched(table)
        row = SparkSession.active().range(1).select(
            F.lit(table).alias("table"), F.lit("-b" if current == "" else "").alias("folder"), F.lit(number + 1).cast("long").alias("number")
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/switches")
        self.name(table)

    def name(self, table: str) -> None:
        """Let the table's name in the catalogue, if it has one, stand for its current rows."""
        if self.database and table in NAMED:
            SparkSession.active().sql(f"CREATE OR REPLACE VIEW {self.database}.{table} AS SELECT * FROM parquet.`{self.path(table)}`")

    def _switched(self, table: str) -> tuple[str, int]:
        try:
            rows = SparkSession.active().read.schema(SWITCHES).parquet(f"{self.root}/switches")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return "", 0
        last = rows.where(F.col("table") == table).agg(F.max_by("folder", "number"), F.max("number")).first()
        return (last[0], last[1]) if last[1] else ("", 0)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lake", layers: Mapping[str, str] = LAYERS) -> Lake:
        """A new lake under the session's shared folder."""
        return cls(fresh_dir(spark, name), layers)
