SELECT * FROM $first_entries
