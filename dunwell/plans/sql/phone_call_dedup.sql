SELECT DISTINCT call_id, account_id, created_at, owner, outcome, disposition, notes, effective_start FROM phone_call
