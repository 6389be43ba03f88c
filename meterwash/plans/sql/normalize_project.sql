SELECT row_order, project, project_clean
FROM records
