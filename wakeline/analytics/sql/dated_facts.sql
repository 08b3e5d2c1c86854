SELECT * FROM $measured(stored_facts) JOIN stored_months USING (month_id)
WHERE ship_id IS NOT NULL AND month_num IS NOT NULL
