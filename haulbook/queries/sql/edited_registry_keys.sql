-- same as: registry_keys with drivers = merge_driver_edits
