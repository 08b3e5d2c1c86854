SELECT * EXCLUDE (created_at), created_at FROM $graded(stored_facts)
