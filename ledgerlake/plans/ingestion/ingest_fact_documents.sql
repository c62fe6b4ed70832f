SELECT * EXCLUDE (body) FROM @taken_responses WHERE source = 'company_facts'
