SELECT row_order, department_clean, project_clean, cost_allocation_valid
FROM records
