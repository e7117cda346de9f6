-- same as: priced_lines with loads = ledger_with_submissions, drivers = registry_with_fallback
