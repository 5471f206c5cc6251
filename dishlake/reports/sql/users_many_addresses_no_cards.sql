FROM users
JOIN (SELECT user_id AS id, count(*) AS address_count FROM user_addresses GROUP BY 1) USING (id)
WHERE address_count > 3 AND id NOT IN (SELECT user_id FROM user_cards)
