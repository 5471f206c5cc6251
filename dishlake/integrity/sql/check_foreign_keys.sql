WITH stored AS (
    -- include key_scan
),
links AS (SELECT unnest(targets, recursive := true) FROM discounts),
children AS (
    SELECT 'user_addresses' AS table_name, id, user_id FROM user_addresses
    UNION ALL BY NAME SELECT 'user_cards' AS table_name, id, user_id FROM user_cards
    UNION ALL BY NAME SELECT 'payments' AS table_name, id, card_id FROM payments
    UNION ALL BY NAME SELECT 'dishes' AS table_name, id, supplier_id FROM dishes
    UNION ALL BY NAME SELECT 'commodities' AS table_name, id, supplier_id FROM commodities
    UNION ALL BY NAME SELECT 'orders_composition' AS table_name, * FROM orders_composition
    UNION ALL BY NAME
    SELECT 'delivery_orders' AS table_name, id, user_id, courier_id, payment_id, discount_id
    FROM delivery_orders
    UNION ALL BY NAME
    SELECT 'discount_to_targets' AS table_name, link_id AS id, dish_id, commodity_id FROM links
),
parents (column_name, parent) AS (
    VALUES ('user_id', 'users'), ('card_id', 'user_cards'), ('supplier_id', 'suppliers'),
           ('order_id', 'delivery_orders'), ('dish_id', 'dishes'), ('commodity_id', 'commodities'),
           ('courier_id', 'couriers'), ('payment_id', 'payments'), ('discount_id', 'discounts')
),
named AS (
    UNPIVOT children ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE missing_id
)
SELECT named.table_name, column_name, named.id, missing_id
FROM named
JOIN parents USING (column_name)
ANTI JOIN stored ON stored.table_name = parent AND stored.id = missing_id
