"""Finding catalogue products by misspelt names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import trim_upper


def _name_pieces(names: DataFrame, max_edits: int) -> DataFrame:
    """Each name cut into ``max_edits + 1`` pieces of nearly equal length, with its length and each piece's number."""
    size, n = F.length("name"), max_edits + 1
    pieces = []
    for i in range(n):
        start, end = F.floor(size * i / n), F.floor(size * (i + 1) / n)
        pieces.append(F.struct(F.lit(i).alias("piece"), F.substring("name", start + 1, end - start).alias("text")))
    return names.select("*", size.alias("size"), F.inline(F.array(*pieces)))


def _possible_pieces(names: DataFrame, max_edits: int) -> DataFrame:
    """Every piece that a name within ``max_edits`` of the given one can share with it."""
    n = max_edits + 1
    sizes = names.select("name", F.explode(F.sequence(F.greatest(F.length("name") - max_edits, F.lit(0)), F.length("name") + max_edits)).alias("size"))
    pieces = sizes.select("name", "size", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece"))
    start, end = F.floor(F.col("size") * F.col("piece") / n), F.floor(F.col("size") * (F.col("piece") + 1) / n)
    shifted = pieces.select("*", (end - start).alias("length"), F.explode(F.sequence(F.greatest(start - max_edits, F.lit(0)), start + max_edits)).alias("at"))
    return shifted.select("name", "size", "piece", F.substring("name", F.col("at") + 1, F.col("length")).alias("text")).distinct()


def nearest_products(names: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name, matched_product_id, edits) of each distinct ``name`` that has one nearest product within ``max_edits``.

    Edits are characters inserted, deleted or replaced. Of a product name cut
    into one piece more than there may be edits, at least one piece stays whole
    and moves by no more than the edits. So names meet only the products that
    share a piece with them, and the exact distance decides. Names that two
    products are equally near to are left out.
    """
    products = catalog.select("product_id", trim_upper(F.col("product_name")).alias("name")).where("name is not null")
    wanted = _possible_pieces(names.select("name").where("name is not null").distinct(), max_edits)
    known = _name_pieces(products, max_edits).withColumnRenamed("name", "product_name")
    pairs = wanted.join(known, ["size", "piece", "text"]).select("name", "product_id", "product_name").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "product_name", max_edits).cast("long")).where("edits >= 0")
    at_distance = near.groupBy("name", "edits").agg(F.count(F.lit(1)).alias("n"), F.min("product_id").alias("product_id"))
    nearest = at_distance.groupBy("name").agg(F.min(F.struct("edits", "n", "product_id")).alias("best"))
    return nearest.where("best.n = 1").select("name", F.col("best.product_id").alias("matched_product_id"), "best.edits")


def recover_product_ids(silver: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Cleaned orders whose product ID is missing or not in the catalogue, with the product their name stands for.

    Without a name, or without one nearest product, the match is null.
    """
    orders = silver.select("order_id", "product_id", "product_name")
    lost = orders.join(catalog.select("product_id"), "product_id", "left_anti").select(*orders.columns)
    found = nearest_products(lost.select(F.col("product_name").alias("name")), catalog, max_edits)
    return lost.join(found, lost.product_name == found.name, "left").select(*orders.columns, "matched_product_id", "edits")
