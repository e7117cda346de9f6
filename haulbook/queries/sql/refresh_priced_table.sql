-- uses: corrected_lines
SELECT load_id, company_name, driver_name, statement_recipient, delivery_date, statement_date, tons, subtotal,
       fsc_amount, dispatch_fee_total, final_total
FROM corrected_lines
