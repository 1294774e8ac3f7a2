-- with: flow_view
SELECT CAST(row_number() OVER (ORDER BY asset_class) AS INTEGER) AS pos, asset_class
FROM (SELECT DISTINCT asset_class FROM view WHERE asset_class IS NOT NULL)
