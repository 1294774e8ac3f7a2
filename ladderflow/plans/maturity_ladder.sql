-- with: flow_view
, final AS (SELECT max(date) AS day FROM view),
held AS (SELECT ticker, arg_max(target_date, date) AS target_date, max(date) AS date FROM view GROUP BY ticker),
due AS (
    SELECT h.target_date, count(*) AS funds, CAST(coalesce(sum(v.aum), 0) AS BIGINT) AS aum
    FROM held h JOIN view v ON v.ticker = h.ticker AND v.date = h.date
    WHERE h.target_date > (SELECT day FROM final) GROUP BY h.target_date
)
SELECT target_date, funds, aum, CAST(sum(aum) OVER (ORDER BY target_date) AS BIGINT) AS cumulative_aum,
       aum / nullif(sum(aum) OVER (), 0) AS share
FROM due
