SELECT row_order, tag_owner, tag_owner_clean
FROM records
