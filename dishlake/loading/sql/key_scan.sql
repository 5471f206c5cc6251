SELECT 'users' AS table_name, id FROM users
UNION SELECT 'user_cards', id FROM user_cards
UNION SELECT 'payments', id FROM payments
UNION SELECT 'couriers', id FROM couriers
UNION SELECT 'discounts', id FROM discounts
UNION SELECT 'delivery_orders', id FROM delivery_orders
UNION SELECT 'suppliers', id FROM suppliers
UNION SELECT 'dishes', id FROM dishes
UNION SELECT 'commodities', id FROM commodities
UNION SELECT 'categories', unnest(categories).category_id FROM dishes
UNION SELECT 'categories', unnest(categories).category_id FROM commodities
