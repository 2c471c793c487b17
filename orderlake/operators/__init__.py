"""Pure DataFrame operators: validation, marts, monitoring, landing checks, ledger and insights."""
