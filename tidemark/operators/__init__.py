"""DataFrame -> DataFrame operators: current state, change feeds, marts, audits, reconciliation."""
