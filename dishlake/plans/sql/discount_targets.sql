WITH links AS (SELECT id AS discount_id, unnest(targets) AS link FROM discounts)
SELECT discount_id, true AS is_dish, link.dish_id AS item_id FROM links
UNION
SELECT discount_id, false, link.commodity_id FROM links
