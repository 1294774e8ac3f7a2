-- with: flow_view
, moved AS (
    SELECT date, lag(duration_bucket) OVER (PARTITION BY ticker ORDER BY date) AS from_bucket,
           duration_bucket AS to_bucket, aum
    FROM flow_rows
)
SELECT date, from_bucket, to_bucket, count(*) AS funds, CAST(coalesce(sum(aum), 0) AS BIGINT) AS aum,
       CAST(coalesce(sum(aum), 0) AS BIGINT) / 100000000.0 AS aum_eok
FROM moved WHERE from_bucket <> to_bucket
GROUP BY date, from_bucket, to_bucket
