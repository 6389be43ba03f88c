SELECT row_order, tag_owner_clean, tag_env_clean
FROM records
