-- Credits whose team is a person, a nickname or untyped.
SELECT a.entry_id, a.author_seq, a.team_id, t.labeltype_id AS team_type
FROM authors a JOIN cat_labels t ON t.id = a.team_id
WHERE t.labeltype_id IS NULL OR t.labeltype_id IN ('+', '-')
