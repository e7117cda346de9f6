-- same as: repriced_lines with loads = corrected_ledger
