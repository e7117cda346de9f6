-- uses: refresh_dashboard
SELECT all_companies, company_name,
       row_number() OVER (PARTITION BY all_companies, company_name ORDER BY tons DESC, pick_up, drop_off)::INTEGER
           AS lane_rank,
       pick_up, drop_off, tons, loads
FROM refresh_dashboard
WHERE panel = 'route'
QUALIFY lane_rank <= 10
