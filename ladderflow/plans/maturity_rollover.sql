-- with: flow_view
, held AS (
    SELECT target_date, ticker, arg_max(coalesce(aum, 0), date) AS aum FROM view WHERE date <= target_date GROUP BY target_date, ticker
),
due AS (
    SELECT target_date AS due, count(*) AS funds, CAST(sum(aum) AS BIGINT) AS repaid FROM held GROUP BY target_date
    HAVING target_date - 19 >= (SELECT min(date) FROM view) AND target_date + 20 <= (SELECT max(date) FROM view)
)
SELECT due AS target_date, duration_bucket, any_value(funds) AS funds, any_value(repaid) AS repaid,
       coalesce(sum(net_fund_flow) FILTER (date <= due), 0.0) AS flow_before, coalesce(sum(net_fund_flow) FILTER (date > due), 0.0) AS flow_after
FROM due JOIN view ON target_date > due AND date BETWEEN due - 19 AND due + 20
GROUP BY due, duration_bucket
