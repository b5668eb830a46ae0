"""Record schemas of the raw inputs and of the published rows.

Schemas are data: the change-log typing, the dimension bootstrap and the
dimension replay are all driven by the field lists below, so one merge and one
lookup serve every table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# --------------------------------------------------------------------------
# Raw input tables
# --------------------------------------------------------------------------

ROW_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tableName", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("executeTime", T.TimestampNTZType()),
    T.StructField("columns", T.MapType(T.StringType(), T.StringType())),
])

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

ACCESS_LINES = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("log_file", T.StringType()),
])

IP_RANGES = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("location", T.StringType()),
])


DB_GOODS = (
    "goodsId BIGINT, goodsSn STRING, productNo STRING, goodsName STRING, goodsImg STRING, "
    "shopId BIGINT, goodsType INT, marketPrice DOUBLE, shopPrice DOUBLE, warnStock INT, "
    "goodsStock INT, goodsUnit STRING, goodsTips STRING, isSale INT, isBest INT, isHot INT, "
    "isNew INT, isRecom INT, goodsCatIdPath STRING, goodsCatId BIGINT, shopCatId1 BIGINT, "
    "shopCatId2 BIGINT, brandId BIGINT, goodsDesc STRING, goodsStatus INT, saleNum INT, "
    "saleTime TIMESTAMP_NTZ, visitNum INT, appraiseNum INT, isSpec INT, gallery STRING, "
    "goodsSeoKeywords STRING, illegalRemarks STRING, dataFlag INT, createTime TIMESTAMP_NTZ, "
    "isFreeShipping INT, goodsSerachKeywords STRING, modifyTime TIMESTAMP_NTZ")

DB_SHOPS = (
    "shopId BIGINT, shopSn STRING, userId BIGINT, areaIdPath STRING, areaId BIGINT, "
    "shopName STRING, shopCompany STRING, shopkeeper STRING, telephone STRING, "
    "shopAddress STRING, isSelf INT, shopStatus INT, createTime TIMESTAMP_NTZ, dataFlag INT")

DB_GOODS_CATS = (
    "catId BIGINT, parentId BIGINT, catName STRING, cat_level INT, isShow INT, catSort INT, "
    "dataFlag INT, createTime TIMESTAMP_NTZ")

DB_ORG = (
    "orgId BIGINT, parentId BIGINT, orgName STRING, orgLevel INT, managerId BIGINT, "
    "createTime TIMESTAMP_NTZ, dataFlag INT")

DB_SHOP_CATS = (
    "catId BIGINT, parentId BIGINT, catName STRING, isShow INT, catSort INT, dataFlag INT, "
    "createTime TIMESTAMP_NTZ")

# Read schemas: StructType objects or DDL strings, both accepted by DataFrameReader.schema.
TABLE_SCHEMAS: dict[str, T.StructType | str] = {
    "row_changes": ROW_CHANGES,
    "cart_msgs": MESSAGES,
    "review_msgs": MESSAGES,
    "change_msgs": MESSAGES,
    "access_lines": ACCESS_LINES,
    "ip_ranges": IP_RANGES,
    "db_goods": DB_GOODS,
    "db_shops": DB_SHOPS,
    "db_goods_cats": DB_GOODS_CATS,
    "db_org": DB_ORG,
    "db_shop_cats": DB_SHOP_CATS,
}

# --------------------------------------------------------------------------
# Typed change rows
# --------------------------------------------------------------------------

# A field of a change map: its output name and Spark type name.  An insert or
# update must carry a valid value for every numeric field; text fields are the
# map text unchanged.
@dataclass(frozen=True)
class Field:
    name: str
    type: str  # "bigint", "int", "double" or "string"

    @property
    def numeric(self) -> bool:
        return self.type != "string"


def fields(spec: str) -> tuple[Field, ...]:
    """Parse "name TYPE, name TYPE" into Field objects."""
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(Field(name, typ.lower()))
    return tuple(out)


# The 51 columns of an order, in published order (orders source table).
ORDER_FIELDS = fields(
    "orderId BIGINT, orderNo STRING, userId BIGINT, orderStatus INT, goodsMoney DOUBLE, "
    "deliverType INT, deliverMoney DOUBLE, totalMoney DOUBLE, realTotalMoney DOUBLE, "
    "payType INT, isPay INT, areaId INT, areaIdPath STRING, userName STRING, "
    "userAddress STRING, userPhone STRING, orderScore INT, isInvoice INT, "
    "invoiceClient STRING, orderRemarks STRING, orderSrc INT, needPay DOUBLE, payRand INT, "
    "orderType INT, isRefund INT, isAppraise INT, cancelReason INT, rejectReason INT, "
    "rejectOtherReason STRING, isClosed INT, goodsSearchKeys STRING, orderunique STRING, "
    "receiveTime STRING, deliveryTime STRING, tradeNo STRING, dataFlag INT, "
    "createTime STRING, settlementId INT, commissionFee DOUBLE, scoreMoney DOUBLE, "
    "useScore INT, orderCode STRING, extraJson STRING, orderCodeTargetId INT, "
    "noticeDeliver INT, invoiceJson STRING, lockCashMoney DOUBLE, payTime STRING, "
    "isBatch INT, totalPayFee INT, isFromCart STRING")

# The order-line fields read from the order_goods source table.
ORDER_LINE_FIELDS = fields(
    "ogId BIGINT, orderId BIGINT, goodsId BIGINT, goodsNum BIGINT, goodsPrice DOUBLE, "
    "goodsName STRING")

# The 35 goods source columns copied as text into the goods feed, in order.
GOODS_SOURCE_COLUMNS = (
    "goodsId", "goodsSn", "productNo", "goodsName", "goodsImg", "shopId", "goodsType",
    "marketPrice", "shopPrice", "warnStock", "goodsStock", "goodsUnit", "goodsTips",
    "isSale", "isBest", "isHot", "isNew", "isRecom", "goodsCatIdPath", "brandId",
    "goodsDesc", "goodsStatus", "saleNum", "saleTime", "visitNum", "appraiseNum", "isSpec",
    "gallery", "goodsSeoKeywords", "illegalRemarks", "dataFlag", "createTime",
    "isFreeShipping", "goodsSerachKeywords", "modifyTime")


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class DimensionSpec:
    """A keyed dimension: where its snapshot and its changes come from.

    ``fields[0]`` is the key.  Numeric change fields must parse strictly;
    text fields are the map text unchanged.  In the snapshot a null number
    becomes 0 and a number stored as text is rendered in decimal.
    """

    name: str
    snapshot_table: str
    source_table: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


DIM_GOODS = DimensionSpec(
    "dim_goods", "db_goods", "goods",
    fields("goodsId BIGINT, goodsName STRING, shopId BIGINT, goodsCatId INT, shopPrice DOUBLE"))
DIM_SHOPS = DimensionSpec(
    "dim_shops", "db_shops", "shops",
    fields("shopId INT, areaId INT, shopName STRING, shopCompany STRING"))
DIM_GOODS_CATS = DimensionSpec(
    "dim_goods_cats", "db_goods_cats", "goods_cats",
    fields("catId STRING, parentId STRING, catName STRING, cat_level STRING"))
DIM_ORG = DimensionSpec(
    "dim_org", "db_org", "org",
    fields("orgId INT, parentId INT, orgName STRING, orgLevel INT"))
DIM_SHOP_CATS = DimensionSpec(
    "dim_shop_cats", "db_shop_cats", "shop_cats",
    fields("catId STRING, parentId STRING, catName STRING, catSort STRING"))

DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_GOODS, DIM_SHOPS, DIM_GOODS_CATS, DIM_ORG, DIM_SHOP_CATS)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

# Event types that the replay of a keyed table acts on; anything else is ignored.
UPSERT_EVENTS = ("insert", "update")
DELETE_EVENT = "delete"
