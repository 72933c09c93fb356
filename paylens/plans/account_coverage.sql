-- Active employment rows: total, with a linked account and without one.
SELECT COUNT(*) AS total, COUNT(user_id) AS with_account, COUNT(*) - COUNT(user_id) AS without_account
FROM members WHERE resigned_on IS NULL
