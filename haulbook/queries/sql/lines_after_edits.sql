-- same as: repriced_lines with drivers = merge_driver_edits
