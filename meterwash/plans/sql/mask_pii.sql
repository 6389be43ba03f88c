SELECT row_order, ticket_text_masked
FROM records
