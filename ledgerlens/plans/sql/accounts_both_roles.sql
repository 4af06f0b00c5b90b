WITH d AS (SELECT delegator AS account, count(*) AS as_delegator FROM operations GROUP BY 1),
     v AS (SELECT voter AS account, count(*) AS as_voter FROM operations GROUP BY 1)
SELECT d.account, d.as_delegator, v.as_voter FROM d JOIN v ON d.account = v.account
