SELECT row_order, ticket_id_clean
FROM records
