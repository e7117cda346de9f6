-- same as: lines_without_overlaps with loads = renamed_loads, drivers = single_drivers
