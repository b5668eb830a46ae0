"""Many-to-one lookups from facts into dimension tables.

Every lookup is a left equi-join.  The dimension side carries its own key
column, which is non-null exactly when the lookup hit, so a null *inside* a
found row is never mistaken for a miss; defaults (0 or "") are applied from
that hit flag, not with ``coalesce``.  Chains end at the first miss: the next
hop joins on a column of the previous hop, which is null after a miss.

Join strategy is left to Catalyst and AQE.  The category and organisation
tables have a fixed size and are broadcast by the size check Spark applies to
every join side; a large goods or shop table falls back to a sort-merge join
whose skewed partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import parse_integer


def _prefixed(dim: DataFrame, prefix: str, columns: dict[str, str]) -> DataFrame:
    return dim.select(*[F.col(src).alias(f"{prefix}{dst}") for src, dst in columns.items()])


def category_chain(df: DataFrame, leaf_text: Column, cats: DataFrame, prefix: str = "_cat") -> DataFrame:
    """Add the leaf category, its parent and its grandparent (third, second, first level).

    ``cats`` is the goods category dimension with text ``catId`` and
    ``parentId``.  Added columns: ``{prefix}3_id``, ``_name``, ``_parent`` and the
    same for levels 2 and 1, all null after the first miss.  Positions decide
    the level; ``cat_level`` is not consulted.
    """
    spec = {"catId": "id", "parentId": "parent", "catName": "name"}
    c3 = _prefixed(cats, f"{prefix}3_", spec)
    c2 = _prefixed(cats, f"{prefix}2_", spec)
    c1 = _prefixed(cats, f"{prefix}1_", spec)
    out = df.withColumn(f"{prefix}_leaf", leaf_text)
    out = out.join(c3, F.col(f"{prefix}_leaf") == F.col(f"{prefix}3_id"), "left")
    out = out.join(c2, F.col(f"{prefix}3_parent") == F.col(f"{prefix}2_id"), "left")
    out = out.join(c1, F.col(f"{prefix}2_parent") == F.col(f"{prefix}1_id"), "left")
    return out.drop(f"{prefix}_leaf")


def category_complete(prefix: str = "_cat") -> Column:
    return F.col(f"{prefix}1_id").isNotNull()


def category_ids_integral(prefix: str = "_cat") -> Column:
    return (
        parse_integer(F.col(f"{prefix}3_id"), "int").isNotNull()
        & parse_integer(F.col(f"{prefix}2_id"), "int").isNotNull()
        & parse_integer(F.col(f"{prefix}1_id"), "int").isNotNull()
    )


def area_chain(df: DataFrame, area_key: Column, org: DataFrame, prefix: str = "_shop") -> DataFrame:
    """Add the city with ``orgId = area_key`` and the city's parent organisation.

    Added columns: ``{prefix}_city_id``, ``_city_name``, ``_city_parent``,
    ``{prefix}_region_id`` and ``_region_name``.
    """
    city = _prefixed(org, f"{prefix}_city_", {"orgId": "id", "orgName": "name", "parentId": "parent"})
    region = _prefixed(org, f"{prefix}_region_", {"orgId": "id", "orgName": "name"})
    out = df.withColumn(f"{prefix}_area_key", area_key)
    out = out.join(city, F.col(f"{prefix}_area_key") == F.col(f"{prefix}_city_id"), "left")
    out = out.join(region, F.col(f"{prefix}_city_parent") == F.col(f"{prefix}_region_id"), "left")
    return out.drop(f"{prefix}_area_key")


def shop_chain(df: DataFrame, shop_key: Column, shops: DataFrame, org: DataFrame,
               prefix: str = "_shop", by_text: bool = False) -> DataFrame:
    """Add the shop, its city (by ``areaId``) and the city's parent organisation.

    Added columns: ``{prefix}_id``, ``_area``, ``_name``, ``_company`` and those
    of :func:`area_chain`.  With ``by_text`` the shop key is compared with the
    shop id as decimal text, so " 7" or "007" miss shop 7.
    """
    sh = shops.select(
        (F.col("shopId").cast("string") if by_text else F.col("shopId").cast("bigint")).alias(f"{prefix}_key"),
        F.col("shopId").alias(f"{prefix}_id"),
        F.col("areaId").alias(f"{prefix}_area"),
        F.col("shopName").alias(f"{prefix}_name"),
        F.col("shopCompany").alias(f"{prefix}_company"),
    )
    key = shop_key if by_text else shop_key.cast("bigint")
    out = df.withColumn(f"{prefix}_lookup", key)
    out = out.join(sh, F.col(f"{prefix}_lookup") == F.col(f"{prefix}_key"), "left")
    out = area_chain(out, F.col(f"{prefix}_area"), org, prefix)
    return out.drop(f"{prefix}_lookup", f"{prefix}_key")


def found(column: str) -> Column:
    return F.col(column).isNotNull()


def or_default(hit: Column, value: Column, default) -> Column:
    """``value`` when the lookup hit, else the miss default (nulls inside a hit stay null)."""
    return F.when(hit, value).otherwise(F.lit(default))


def shop_category_pair(df: DataFrame, key1: Column, key2: Column, shop_cats: DataFrame) -> DataFrame:
    """Look up the in-shop category table twice, each role by its own key.

    Adds ``shopCatId1``, ``shopCatName1``, ``shopCatId2``, ``shopCatName2``; a
    miss gives "" for both id and name of that role.
    """
    out = df
    for role, key in (("1", key1), ("2", key2)):
        dim = shop_cats.select(F.col("catId").alias(f"_sc{role}_id"), F.col("catName").alias(f"_sc{role}_name"))
        out = out.withColumn(f"_sc{role}_key", key).join(
            dim, F.col(f"_sc{role}_key") == F.col(f"_sc{role}_id"), "left")
        hit = found(f"_sc{role}_id")
        out = (
            out.withColumn(f"shopCatId{role}", or_default(hit, F.col(f"_sc{role}_id"), ""))
            .withColumn(f"shopCatName{role}", or_default(hit, F.col(f"_sc{role}_name"), ""))
            .drop(f"_sc{role}_key", f"_sc{role}_id", f"_sc{role}_name")
        )
    return out
