-- same as: priced_lines with fsc_rates = daily_surcharges, dispatch_rates = daily_fees
