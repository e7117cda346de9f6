-- same as: priced_lines with rates = edited_rates, fsc_rates = edited_fsc_rates, dispatch_rates = edited_dispatch_rates
