-- uses: priced_lines
SELECT load_id, company_name, driver_name, statement_recipient, delivery_date, statement_date, ticket_number,
       truck_number, material, pick_up, drop_off, tons, rate, subtotal, active_dispatch_rate, active_fsc_rate,
       apply_fsc, fsc_amount, dispatch_fee_total, final_total
FROM priced_lines
