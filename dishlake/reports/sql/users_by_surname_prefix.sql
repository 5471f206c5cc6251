-- 1040 is the Cyrillic capital letter A.
FROM users WHERE starts_with(surname, chr(1040))
