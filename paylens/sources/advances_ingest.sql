-- Clean advances: one valid row per txn_id (known user, positive amount, created no later than loaded).
SELECT DISTINCT txn_id, user_id, company_id, created_at, status, amount, destination, loaded_at
FROM advances
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND amount > 0 AND created_at <= loaded_at
