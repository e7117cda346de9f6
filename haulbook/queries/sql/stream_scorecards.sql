-- uses: refresh_dashboard
SELECT * EXCLUDE (all_companies, company_name) FROM refresh_dashboard WHERE all_companies
