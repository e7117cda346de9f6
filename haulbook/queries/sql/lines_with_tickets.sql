-- same as: priced_lines with loads = ingest_loads
