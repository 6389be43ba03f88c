SELECT
    incident_id_clean,
    count(*) AS n_rows,
    count(*) FILTER (sla_event_clean) AS n_sla_events,
    count(DISTINCT account_clean) AS n_accounts,
    count(DISTINCT ticket_id_clean) AS n_tickets,
    min(ts_utc_corrected) AS first_ts,
    max(ts_utc_corrected) AS last_ts,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total,
    coalesce(sum(cost_inr) FILTER (sla_event_clean), 0)::DECIMAL(28, 2) AS sla_inr
FROM clean
WHERE incident_id_clean IS NOT NULL
GROUP BY incident_id_clean
