-- include users_never_paid_by_card
