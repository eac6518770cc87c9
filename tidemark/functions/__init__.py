"""Column expressions shared by the operators (calendar, hashing, fingerprints)."""
