-- uses: lines_after_changes
SELECT ticket_number, is_new, company_name, driver_name, statement_recipient, delivery_date, statement_date, pick_up,
       drop_off, tons, subtotal, fsc_amount, dispatch_fee_total, final_total
FROM lines_after_changes
