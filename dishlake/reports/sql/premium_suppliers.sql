WITH cheap AS (SELECT supplier_id FROM dishes QUALIFY cost * count(*) OVER () <= sum(cost) OVER ())
SELECT * REPLACE (rating::DOUBLE AS rating)
FROM suppliers ANTI JOIN cheap ON supplier_id = id
