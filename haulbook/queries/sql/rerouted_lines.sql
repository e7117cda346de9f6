-- same as: priced_lines with drivers = merge_driver_edits
