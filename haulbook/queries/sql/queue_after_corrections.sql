-- same as: rematch_unknown_loads with loads = ledger_after_corrections
