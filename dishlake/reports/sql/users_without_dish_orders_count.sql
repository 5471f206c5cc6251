-- include users_without_dish_orders
