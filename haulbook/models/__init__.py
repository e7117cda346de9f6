"""Models trained on the ledger. Their output is advisory for office staff and never affects billing."""
