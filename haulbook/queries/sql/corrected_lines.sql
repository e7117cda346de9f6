-- same as: priced_lines with loads = corrected_ledger
