-- same as: refresh_dashboard with statements = lines_after_changes
