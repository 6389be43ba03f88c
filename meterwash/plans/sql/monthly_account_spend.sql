WITH statements AS (
    SELECT
        account_clean,
        date_trunc('month', ts_utc_corrected)::DATE AS billing_month,
        count(*) AS n_rows,
        count(*) - count(cost_inr) AS n_unpriced,
        coalesce(sum(cost_inr) FILTER (free_tier_clean = 'NONE'), 0)::DECIMAL(28, 2) AS paid_inr,
        coalesce(sum(cost_inr) FILTER (free_tier_clean = 'FREE_TIER'), 0)::DECIMAL(28, 2) AS free_tier_inr,
        coalesce(sum(cost_inr) FILTER (free_tier_clean = 'CREDIT'), 0)::DECIMAL(28, 2) AS credit_inr,
        coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
    FROM clean
    GROUP BY ALL
)
SELECT this.*, (this.inr_total - previous.inr_total)::DECIMAL(28, 2) AS change_inr
FROM statements AS this
LEFT JOIN statements AS previous
    ON previous.account_clean = this.account_clean AND previous.billing_month + INTERVAL 1 MONTH = this.billing_month
