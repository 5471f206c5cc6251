FROM users
JOIN (SELECT user_id AS id, count(*) AS address_count FROM user_addresses GROUP BY 1) USING (id)
JOIN (SELECT user_id AS id, count(*) AS card_count FROM user_cards GROUP BY 1) USING (id)
