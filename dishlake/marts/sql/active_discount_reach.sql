WITH sold AS (
    -- include sales
),
items AS (
    -- include items
),
named AS (
    -- include discount_targets
),
covered AS (SELECT discount_id AS covering, is_dish, item_id FROM named NATURAL JOIN items),
hits AS (FROM covered JOIN sold USING (is_dish, item_id))
SELECT d.id AS discount_id,
       (SELECT count(*) FROM covered WHERE covering = d.id) AS item_count,
       (SELECT count(*) FROM hits WHERE covering = d.id) AS units,
       (SELECT coalesce(sum(cost), 0)::BIGINT FROM hits WHERE covering = d.id) AS sales,
       (SELECT count(*) FROM delivery_orders AS o WHERE o.discount_id = d.id) AS orders_using,
       (SELECT count(DISTINCT order_id) FROM hits WHERE covering = d.id AND hits.discount_id = d.id)
           AS orders_on_target
FROM discounts AS d
WHERE active
