SELECT count(*) / nullif(count(DISTINCT supplier_id), 0) AS avg_dishes_per_supplier FROM dishes
