SELECT row_order, department, department_clean
FROM records
