WITH typed AS (
  SELECT seq, eventType, executeTime,
    CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END AS orderId,
    columns['orderNo'] AS orderNo,
    CASE WHEN regexp_full_match(columns['userId'], '-?[0-9]+') THEN try_cast(columns['userId'] AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(columns['orderStatus'], '-?[0-9]+') THEN try_cast(columns['orderStatus'] AS INTEGER) END AS orderStatus,
    CASE WHEN regexp_full_match(columns['goodsMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsMoney']) AS DOUBLE) END AS goodsMoney,
    CASE WHEN regexp_full_match(columns['deliverType'], '-?[0-9]+') THEN try_cast(columns['deliverType'] AS INTEGER) END AS deliverType,
    CASE WHEN regexp_full_match(columns['deliverMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['deliverMoney']) AS DOUBLE) END AS deliverMoney,
    CASE WHEN regexp_full_match(columns['totalMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['totalMoney']) AS DOUBLE) END AS totalMoney,
    CASE WHEN regexp_full_match(columns['realTotalMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['realTotalMoney']) AS DOUBLE) END AS realTotalMoney,
    CASE WHEN regexp_full_match(columns['payType'], '-?[0-9]+') THEN try_cast(columns['payType'] AS INTEGER) END AS payType,
    CASE WHEN regexp_full_match(columns['isPay'], '-?[0-9]+') THEN try_cast(columns['isPay'] AS INTEGER) END AS isPay,
    CASE WHEN regexp_full_match(columns['areaId'], '-?[0-9]+') THEN try_cast(columns['areaId'] AS INTEGER) END AS areaId,
    columns['areaIdPath'] AS areaIdPath,
    columns['userName'] AS userName,
    columns['userAddress'] AS userAddress,
    columns['userPhone'] AS userPhone,
    CASE WHEN regexp_full_match(columns['orderScore'], '-?[0-9]+') THEN try_cast(columns['orderScore'] AS INTEGER) END AS orderScore,
    CASE WHEN regexp_full_match(columns['isInvoice'], '-?[0-9]+') THEN try_cast(columns['isInvoice'] AS INTEGER) END AS isInvoice,
    columns['invoiceClient'] AS invoiceClient,
    columns['orderRemarks'] AS orderRemarks,
    CASE WHEN regexp_full_match(columns['orderSrc'], '-?[0-9]+') THEN try_cast(columns['orderSrc'] AS INTEGER) END AS orderSrc,
    CASE WHEN regexp_full_match(columns['needPay'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['needPay']) AS DOUBLE) END AS needPay,
    CASE WHEN regexp_full_match(columns['payRand'], '-?[0-9]+') THEN try_cast(columns['payRand'] AS INTEGER) END AS payRand,
    CASE WHEN regexp_full_match(columns['orderType'], '-?[0-9]+') THEN try_cast(columns['orderType'] AS INTEGER) END AS orderType,
    CASE WHEN regexp_full_match(columns['isRefund'], '-?[0-9]+') THEN try_cast(columns['isRefund'] AS INTEGER) END AS isRefund,
    CASE WHEN regexp_full_match(columns['isAppraise'], '-?[0-9]+') THEN try_cast(columns['isAppraise'] AS INTEGER) END AS isAppraise,
    CASE WHEN regexp_full_match(columns['cancelReason'], '-?[0-9]+') THEN try_cast(columns['cancelReason'] AS INTEGER) END AS cancelReason,
    CASE WHEN regexp_full_match(columns['rejectReason'], '-?[0-9]+') THEN try_cast(columns['rejectReason'] AS INTEGER) END AS rejectReason,
    columns['rejectOtherReason'] AS rejectOtherReason,
    CASE WHEN regexp_full_match(columns['isClosed'], '-?[0-9]+') THEN try_cast(columns['isClosed'] AS INTEGER) END AS isClosed,
    columns['goodsSearchKeys'] AS goodsSearchKeys,
    columns['orderunique'] AS orderunique,
    columns['receiveTime'] AS receiveTime,
    columns['deliveryTime'] AS deliveryTime,
    columns['tradeNo'] AS tradeNo,
    CASE WHEN regexp_full_match(columns['dataFlag'], '-?[0-9]+') THEN try_cast(columns['dataFlag'] AS INTEGER) END AS dataFlag,
    columns['createTime'] AS createTime,
    CASE WHEN regexp_full_match(columns['settlementId'], '-?[0-9]+') THEN try_cast(columns['settlementId'] AS INTEGER) END AS settlementId,
    CASE WHEN regexp_full_match(columns['commissionFee'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['commissionFee']) AS DOUBLE) END AS commissionFee,
    CASE WHEN regexp_full_match(columns['scoreMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['scoreMoney']) AS DOUBLE) END AS scoreMoney,
    CASE WHEN regexp_full_match(columns['useScore'], '-?[0-9]+') THEN try_cast(columns['useScore'] AS INTEGER) END AS useScore,
    columns['orderCode'] AS orderCode,
    columns['extraJson'] AS extraJson,
    CASE WHEN regexp_full_match(columns['orderCodeTargetId'], '-?[0-9]+') THEN try_cast(columns['orderCodeTargetId'] AS INTEGER) END AS orderCodeTargetId,
    CASE WHEN regexp_full_match(columns['noticeDeliver'], '-?[0-9]+') THEN try_cast(columns['noticeDeliver'] AS INTEGER) END AS noticeDeliver,
    columns['invoiceJson'] AS invoiceJson,
    CASE WHEN regexp_full_match(columns['lockCashMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['lockCashMoney']) AS DOUBLE) END AS lockCashMoney,
    columns['payTime'] AS payTime,
    CASE WHEN regexp_full_match(columns['isBatch'], '-?[0-9]+') THEN try_cast(columns['isBatch'] AS INTEGER) END AS isBatch,
    CASE WHEN regexp_full_match(columns['totalPayFee'], '-?[0-9]+') THEN try_cast(columns['totalPayFee'] AS INTEGER) END AS totalPayFee,
    columns['isFromCart'] AS isFromCart
  FROM row_changes WHERE tableName = 'orders'
),
applied AS (
  SELECT DISTINCT * FROM typed
  WHERE orderId IS NOT NULL AND (eventType = 'delete' OR (eventType IN ('insert', 'update') AND orderId IS NOT NULL AND userId IS NOT NULL AND orderStatus IS NOT NULL AND goodsMoney IS NOT NULL AND deliverType IS NOT NULL AND deliverMoney IS NOT NULL AND totalMoney IS NOT NULL AND realTotalMoney IS NOT NULL AND payType IS NOT NULL AND isPay IS NOT NULL AND areaId IS NOT NULL AND orderScore IS NOT NULL AND isInvoice IS NOT NULL AND orderSrc IS NOT NULL AND needPay IS NOT NULL AND payRand IS NOT NULL AND orderType IS NOT NULL AND isRefund IS NOT NULL AND isAppraise IS NOT NULL AND cancelReason IS NOT NULL AND rejectReason IS NOT NULL AND isClosed IS NOT NULL AND dataFlag IS NOT NULL AND settlementId IS NOT NULL AND commissionFee IS NOT NULL AND scoreMoney IS NOT NULL AND useScore IS NOT NULL AND orderCodeTargetId IS NOT NULL AND noticeDeliver IS NOT NULL AND lockCashMoney IS NOT NULL AND isBatch IS NOT NULL AND totalPayFee IS NOT NULL))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY seq DESC) rn FROM applied)
SELECT orderId, seq, userId, orderStatus, isPay, totalMoney, realTotalMoney, orderSrc, areaId, createTime, payTime
FROM ranked WHERE rn = 1 AND eventType <> 'delete'
