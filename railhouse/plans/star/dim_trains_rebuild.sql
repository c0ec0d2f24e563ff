SELECT DISTINCT train_number, train_category, train_type, commuter_line_id, train_id
FROM star_rows WHERE cut = 'whole'
