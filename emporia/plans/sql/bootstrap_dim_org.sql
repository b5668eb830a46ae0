SELECT coalesce(CAST(orgId AS INTEGER), 0) AS orgId, coalesce(CAST(parentId AS INTEGER), 0) AS parentId,
       orgName, coalesce(CAST(orgLevel AS INTEGER), 0) AS orgLevel
FROM db_org
