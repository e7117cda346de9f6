-- same as: lines_after_edits with loads = closing_ledger
