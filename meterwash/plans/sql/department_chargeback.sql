SELECT
    *,
    inr_total::DOUBLE
        / nullif(sum(inr_total) FILTER (department_clean = 'ALL') OVER (PARTITION BY billing_month), 0) AS month_share
FROM (
    SELECT
        date_trunc('month', ts_utc_corrected)::DATE AS billing_month,
        coalesce(department_clean, 'ALL') AS department_clean,
        coalesce(project_clean, 'ALL') AS project_clean,
        count(*) AS n_rows,
        coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total,
        coalesce(sum(cost_inr) FILTER (NOT cost_allocation_valid), 0)::DECIMAL(28, 2) AS unallocated_inr
    FROM clean
    GROUP BY billing_month, ROLLUP (clean.department_clean, clean.project_clean)
)
