-- The facts with exact decimals. Averages are rounded in whole numbers, as / would give a double.
SELECT md5(concat_ws('|', coalesce(provider_npi, '_null_'), coalesce(hcpcs_code, '_null_'),
                     data_year)) AS claim_key,
       * EXCLUDE (charged, allowed, paid, standardized, weight),
       sign(charged) * sign(weight) * ((abs(charged * 20000)::HUGEINT + abs(weight))
           // (2 * abs(weight)))::BIGINT * 0.01 AS avg_charge,
       sign(paid) * sign(weight) * ((abs(paid * 20000)::HUGEINT + abs(weight))
           // (2 * abs(weight)))::BIGINT * 0.01 AS avg_payment,
       round(charged, 2) AS charges, round(allowed, 2) AS allowed, round(paid, 2) AS payment,
       round(standardized, 2) AS standardized
FROM (
    SELECT rndrng_npi AS provider_npi, hcpcs_cd AS hcpcs_code, data_year,
           sum(tot_srvcs) AS services, max(tot_benes)::BIGINT AS beneficiaries,
           sum(tot_bene_day_srvcs) AS day_services,
           nullif(sum(tot_srvcs) * 100, 0)::HUGEINT AS weight,
           sum(tot_srvcs::DECIMAL(20, 2) * avg_sbmtd_chrg) AS charged,
           sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_alowd_amt) AS allowed,
           sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt) AS paid,
           sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_stdzd_amt) AS standardized
    FROM raw_claims
    GROUP BY ALL
)
