-- uses: lines_after_edits
SELECT load_id, company_name, driver_name, statement_recipient, delivery_date, statement_date, rate, subtotal,
       active_dispatch_rate, active_fsc_rate, fsc_amount, dispatch_fee_total, final_total
FROM lines_after_edits
