SELECT account_id, portfolio_id, portfolio_name, batch_id, contact_id, account_number, card_number, customer_name, seller, debt_amount, principal, outstanding_balance, outstanding_amount, outstanding_principal, stage, written_off_at, outsourcing, effective_start, effective_end FROM account
WHERE effective_start <= TIMESTAMP '2026-01-31 23:59:59'
  AND (effective_end IS NULL OR effective_end > TIMESTAMP '2026-01-31 23:59:59')
