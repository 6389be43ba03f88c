-- The cleaning steps that the other statements select from. DuckDB dialect; times are naive UTC.
WITH delivered AS (
    SELECT 0::BIGINT AS delivery_no, * FROM raw_billing
    UNION ALL BY NAME
    SELECT DISTINCT * FROM late_billing
),

delivered_text AS (
    SELECT
        delivery_no,
        row_order,
        make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN COLUMNS(* EXCLUDE (delivery_no, row_order, received_at)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (delivery_no, row_order, received_at)) END
    FROM delivered
),

-- The export's records, with row_order and the 28 text columns.
loaded AS (
    SELECT * EXCLUDE (delivery_no, received_at) FROM delivered_text WHERE delivery_no = 0
),

trimmed AS (
    SELECT
        *,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (delivery_no, row_order, received_at)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ), '') AS "t_\0"
    FROM delivered_text
),

keyed AS (
    SELECT
        *,
        translate(upper(t_sku), '_.', '--') AS sku_key,
        CASE WHEN t_resource_id NOT IN ('N/A', 'na', 'NA') THEN translate(upper(t_resource_id), '_.', '--') END
            AS resource_key,
        CASE WHEN t_region NOT IN ('N/A', 'na') THEN regexp_replace(upper(t_region), '[\s\v\x85\pZ]+', ' ', 'g') END
            AS region_key,
        translate(upper(t_department), ' -', '__') AS department_key,
        translate(upper(t_project), ' _', '--') AS project_key,
        regexp_replace(replace(usage, ',', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS usage_text,
        regexp_replace(cost, '[₹$€£¥A-Za-z\s\v\x85\pZ]', '', 'g') AS cost_digits,
        regexp_extract(
            upper(t_ts),
            '^(.*?)(?:([ T])(\d\d?):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?: ?(?:([AP]M)|Z|UTC|([+-])(\d\d):?(\d\d)))?)?$',
            ['date', 'separator', 'hour', 'minute', 'second', 'half', 'sign', 'zone_hour', 'zone_minute']
        ) AS stamp
    FROM trimmed
),

parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_matches(stamp.date, '^\d{4}[-/]\d\d?[-/]\d\d?$')
                THEN try_strptime(stamp.date, ['%Y-%m-%d', '%Y/%m/%d'])
            WHEN regexp_matches(stamp.date, '^(\d\d-\d\d-|\d\d?/\d\d?/)\d{4}$')
                THEN try_strptime(stamp.date, ['%d-%m-%Y', '%m/%d/%Y', '%d/%m/%Y'])
            WHEN regexp_matches(stamp.date, '^([A-Z]+ \d\d?,? |\d\d?[- ][A-Z]+[- ])\d{4}$')
                THEN try_strptime(translate(stamp.date, '-,', ' '), ['%b %d %Y', '%B %d %Y', '%d %b %Y', '%d %B %Y'])
        END AS midnight,
        ('0' || stamp.hour)::INT AS hh,
        ('0' || stamp.minute)::INT AS mm,
        ('0' || stamp.second)::INT AS ss,
        (stamp.sign || '1')::INT * (('0' || stamp.zone_hour)::INT * 60 + ('0' || stamp.zone_minute)::INT)
            AS zone_minutes,
        CASE WHEN regexp_full_match(usage_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(usage_text AS DECIMAL(31, 12)) END AS usage_number,
        CASE WHEN lower(t_unit) IN ('min', 'minute', 'minutes') THEN 60
            WHEN lower(t_unit) IN ('hr', 'hrs', 'hour', 'hours') THEN 3600
            ELSE 1 END AS unit_seconds,
        replace(CASE
            WHEN regexp_matches(cost_digits, '^[^.]*,.*\.') THEN replace(cost_digits, ',', '')
            WHEN contains(cost_digits, ',') THEN replace(cost_digits, '.', '')
            ELSE cost_digits END, ',', '.') AS cost_number,
        CASE WHEN regexp_full_match(t_log_skew_seconds, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(t_log_skew_seconds AS DOUBLE) END AS skew_number
    FROM keyed
),

catalog_keys AS (
    SELECT translate(upper(spelling), '_.', '--') AS sku_key, arg_max(canonical, entry_no) AS product
    FROM (SELECT entry_no, canonical, unnest(variants) AS spelling FROM sku_catalog)
    GROUP BY 1
),

standardized AS (
    SELECT
        *,
        CASE WHEN t_account NOT IN ('N/A', 'na', 'NA') THEN regexp_replace(
            regexp_replace(upper(t_account), '[\s\v\x85\pZ_]', '-', 'g'), 'ACCT(\p{Nd})', 'ACCT-\1', 'g'
        ) END AS account_clean,
        CASE WHEN t_ticket_id NOT IN ('N/A', 'na', 'NA')
            THEN regexp_replace(upper(t_ticket_id), '^(?:TICKET|TKT)-?(\p{Nd}+)$', 'T-\1') END AS ticket_id_clean,
        CASE WHEN t_incident_id NOT IN ('N/A', 'na', 'NA')
            THEN regexp_replace(upper(t_incident_id), '^INC(?:I(?:DENT)?[-_]?)?(\p{Nd}+)$', 'INC-\1') END
            AS incident_id_clean,
        CASE WHEN t_price_version NOT IN ('N/A', 'na') THEN regexp_replace(
            regexp_replace(upper(t_price_version), '^V?(\p{Nd}+)(\.0)?$', 'V\1'), '^(\p{Nd}{4})(Q\p{Nd})$', '\1-\2'
        ) ELSE 'UNKNOWN' END AS price_version_clean,
        coalesce(product, sku_key) AS sku_clean,
        product IS NOT NULL AS in_catalog,
        coalesce(regexp_full_match(resource_key, 'RES-(VM|DB|FUNC|K8S|LB|CDN|ML|GPU)-[\pL\pN]+'), true)
            AS resource_id_valid,
        if(resource_id_valid, '', 'INVALID-') || resource_key AS resource_id_clean,
        CASE WHEN hh < if(stamp.separator = 'T', 24, 48) AND mm < 60 AND ss < 60 AND (stamp.half = '' OR hh % 24 <= 12)
            THEN midnight
                + to_hours(CASE stamp.half WHEN 'AM' THEN hh % 12 WHEN 'PM' THEN hh % 12 + 12 ELSE hh % 24 END)
                + to_minutes(mm - zone_minutes) + to_seconds(ss) END AS ts_utc,
        CASE WHEN isfinite(skew_number) THEN skew_number END AS log_skew_seconds_clean,
        try_cast(trunc(usage_number * unit_seconds::DECIMAL(7, 0)) AS BIGINT) AS usage_seconds,
        CASE WHEN regexp_full_match(cost_number, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(cost_number AS DECIMAL(18, 2)) END AS cost_clean,
        CASE WHEN t_currency IS NULL OR t_currency IN ('N/A', 'na', 'NA') THEN 'UNKNOWN'
            WHEN regexp_matches(upper(t_currency), 'USD|DOLLAR|\$') THEN 'USD'
            WHEN regexp_matches(upper(t_currency), 'INR|₹|RUPEE') THEN 'INR'
            WHEN regexp_matches(upper(t_currency), 'EUR|€') THEN 'EUR'
            ELSE upper(t_currency) END AS currency_clean,
        CASE WHEN regexp_full_match(t_fx_rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(t_fx_rate AS DECIMAL(18, 4)) END AS fx_rate_clean,
        CASE WHEN region_key IN ('AP_SOUTH_1', 'AP SOUTH 1', 'AP-SOUTH1', 'ASIA PACIFIC (MUMBAI)') THEN 'ap-south-1'
            WHEN region_key IN ('US_EAST_1', 'US EAST 1', 'USEAST1', 'UNITED STATES EAST') THEN 'us-east-1'
            WHEN region_key IN ('EU_CENTRAL_1', 'EUCENTRAL1', 'EU CENTRAL', 'EU-CENTRAL1') THEN 'eu-central-1'
            WHEN region_key IN ('CA-CENTRAL', 'CA_CENTRAL_1', 'CANADA CENTRAL', 'CA CENTRAL 1') THEN 'ca-central-1'
            WHEN region_key IN ('AP_SOUTHEAST_1', 'AP-SE-1', 'SINGAPORE') THEN 'ap-southeast-1'
            ELSE lower(region_key) END AS region_clean,
        CASE WHEN contains(translate(upper(free_tier_flag), '-_', ''), 'CREDIT') THEN 'CREDIT'
            WHEN regexp_matches(translate(upper(free_tier_flag), '-_', ''), 'FREE|TIER') THEN 'FREE_TIER'
            ELSE 'NONE' END AS free_tier_clean,
        CASE WHEN regexp_matches(translate(upper(pricing_type), '-_', ''), 'ONDEM|OD') THEN 'ON_DEMAND'
            WHEN regexp_matches(translate(upper(pricing_type), '-_', ''), 'RESERVE|RI') THEN 'RESERVED'
            WHEN regexp_matches(translate(upper(pricing_type), '-_', ''), 'SPOT|PREEMPTIBLE') THEN 'SPOT'
            ELSE 'UNKNOWN' END AS pricing_type_clean,
        CASE WHEN t_tag_owner NOT IN ('N/A', 'na', 'NA') THEN regexp_replace(
            regexp_replace(lower(t_tag_owner), '^(team|grp|group)', 'team-'), '[-_\s\v\x85\pZ]+', '-', 'g'
        ) ELSE 'UNTAGGED' END AS tag_owner_clean,
        CASE WHEN t_tag_env IS NULL OR t_tag_env IN ('N/A', 'na', 'NA') THEN 'UNTAGGED'
            WHEN upper(t_tag_env) IN ('PROD', 'PRODUCTION') THEN 'PROD'
            WHEN upper(t_tag_env) IN ('DEV', 'DEVELOPMENT') THEN 'DEV'
            WHEN upper(t_tag_env) IN ('STAGING', 'STAGE') THEN 'STAGING'
            WHEN upper(t_tag_env) IN ('TEST', 'TESTING', 'QA') THEN 'TEST'
            ELSE 'UNKNOWN' END AS tag_env_clean,
        coalesce(upper(t_sla_event) IN ('YES', 'Y', 'TRUE', '1', 'T'), false) AS sla_event_clean,
        CASE WHEN department_key IN ('ENGINEERING', 'ENG') THEN 'ENGINEERING'
            WHEN department_key IN ('FINANCE', 'FIN') THEN 'FINANCE'
            WHEN department_key IN ('DATA_SCIENCE', 'DS') THEN 'DATA_SCIENCE'
            WHEN department_key IN ('OPS', 'OPERATIONS') THEN 'OPS'
            WHEN department_key IN ('PRODUCT', 'PROD') THEN 'PRODUCT'
            ELSE 'UNALLOCATED' END AS department_clean,
        CASE WHEN regexp_full_match(project_key, '(PROJ-)?(ALPHA|BETA|DELTA)')
            THEN 'PROJ-' || replace(project_key, 'PROJ-', '') ELSE 'UNALLOCATED' END AS project_clean,
        -- Word boundaries are ASCII-only here, so the address pattern starts at a Unicode letter or digit instead.
        regexp_replace(regexp_replace(regexp_replace(
            ticket_text,
            '[\pL\pN_][\pL\pN_.+-]*@[\pL\pN_-]+\.[a-zA-Z]{2,}\b', '***@***.***', 'g'),
            '\b\+?\d[\d\s\pZ-]{8,14}\d\b', '***-***-****', 'g'),
            '\b(by|contact|from|for)[\s\pZ]+[A-Z][a-z]+[\s\pZ][A-Z][a-z]+', '\1 [MASKED]', 'g'
        ) AS ticket_text_masked
    FROM parsed LEFT JOIN catalog_keys USING (sku_key)
),

-- Every record of the export (delivery_no 0) and of the late deliveries, with its raw and clean columns.
received AS (
    SELECT
        *,
        ts IS NOT NULL AND ts_utc IS NULL AS ts_parse_failed,
        CASE WHEN epoch(ts_utc) - trunc(log_skew_seconds_clean) BETWEEN -62135596800 AND 253402300799
            THEN ts_utc - to_seconds(trunc(log_skew_seconds_clean)) ELSE ts_utc END AS ts_utc_corrected,
        coalesce(abs(log_skew_seconds_clean) > 60, false) AS large_skew,
        coalesce(usage_seconds < 300, false) AS is_idle_resource,
        CASE WHEN currency_clean NOT IN ('USD', 'EUR', 'GBP') OR fx_rate_clean = 0 THEN cost_clean
            ELSE try_cast(round(cost_clean::DECIMAL(20, 2) * fx_rate_clean, 2) AS DECIMAL(18, 2)) END AS cost_inr,
        'UNALLOCATED' NOT IN (department_clean, project_clean) AS cost_allocation_valid
    FROM standardized
),

baseline AS (
    SELECT
        account_clean,
        sku_clean,
        count(usage_seconds) AS n_usage,
        avg(usage_seconds) AS mean_usage,
        stddev_samp(usage_seconds) AS std_usage
    FROM received
    WHERE delivery_no = 0 AND account_clean IS NOT NULL AND sku_clean IS NOT NULL
    GROUP BY ALL
),

-- The export's records, copies included, with the flags that depend on other records.
records AS (
    SELECT
        *,
        min(row_order) OVER (PARTITION BY account_clean, ts_utc, sku_clean) AS first_row_order,
        row_order > first_row_order AS duplicate_flag,
        (usage_seconds - mean_usage) / if(std_usage = 0, 1, std_usage) AS usage_zscore,
        coalesce(abs(usage_zscore) > 3, false) AS anomaly_flag
    FROM received LEFT JOIN baseline USING (account_clean, sku_clean)
    WHERE delivery_no = 0
),

kept AS (
    SELECT * FROM records WHERE NOT duplicate_flag
),

clean AS (
    SELECT
        row_order, usage_id, account_clean, ts_utc_corrected, service, sku_clean, usage_seconds, cost_clean, cost_inr,
        currency_clean, fx_rate_clean, region_clean, free_tier_clean, tag_owner_clean, tag_env_clean,
        resource_id_clean, resource_id_valid, ticket_id_clean, ticket_text_masked, incident_id_clean,
        price_version_clean, pricing_type_clean, department_clean, project_clean, sla_event_clean,
        log_skew_seconds_clean, purchase_type, anomaly_flag, duplicate_flag, cost_allocation_valid, is_idle_resource
    FROM kept
)
