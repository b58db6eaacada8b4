"""Report plans: each function takes a ledger (or DataFrames) and returns a lazy DataFrame."""
