SELECT
    row_order,
    ticket_id_clean,
    len(regexp_extract_all(replace(ticket_text_masked, '***@***.***', ' '), '@'))::INT AS n_at_signs,
    len(regexp_extract_all(ticket_text_masked, '\p{Nd}{10,}'))::INT AS n_digit_runs
FROM clean
WHERE n_at_signs + n_digit_runs > 0
