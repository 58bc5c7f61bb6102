"""Reading views and catalog tables, and the stored ledger (append, rollback, reset)."""
