-- same as: corrected_ledger with drivers = merge_driver_edits
