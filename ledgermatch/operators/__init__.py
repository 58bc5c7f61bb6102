"""DataFrame operators: candidate preparation, matching, numbering, ledger legs, reports."""
