SELECT ticker, name,
       CASE WHEN regexp_full_match(target_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(target_date AS DATE) END AS target_date,
       asset_class, is_active = 1 AS is_active
FROM etf_master
WHERE is_active = 1
