-- same as: priced_lines with loads = ledger_after_changes, drivers = registry_with_fallback
