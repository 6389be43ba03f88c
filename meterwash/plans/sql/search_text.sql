SELECT row_order, ticket_text, ticket_text_masked
FROM records
WHERE regexp_matches(ticket_text, '@|Quillomar|Varnavek|Wexundi')
