"""DataFrame operators: cleaning, audits, distributed ranking, approximations, merges."""
