-- same as: lines_after_edits with loads = ledger_after_rematch
