SELECT row_order, tag_env, tag_env_clean
FROM records
