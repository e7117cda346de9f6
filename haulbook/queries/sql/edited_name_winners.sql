-- same as: name_winners with registry_keys = edited_registry_keys
