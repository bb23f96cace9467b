-- uses: typed_release
WITH delivered AS (
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc, count(*) AS n, sum(tot_srvcs) AS services,
           sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt) AS payment
    FROM typed_release
    WHERE data_year = 2022
    GROUP BY ALL
), loaded AS (
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc, count(*) AS n, sum(tot_srvcs) AS services,
           sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt) AS payment
    FROM raw_claims
    WHERE data_year = 2022 AND rndrng_npi IN (SELECT rndrng_npi FROM delivered)
    GROUP BY ALL
)
SELECT coalesce(l.rndrng_npi, d.rndrng_npi) AS rndrng_npi,
       coalesce(l.hcpcs_cd, d.hcpcs_cd) AS hcpcs_cd,
       coalesce(l.place_of_srvc, d.place_of_srvc) AS place_of_srvc,
       CASE WHEN l.n IS NULL THEN 'added' WHEN d.n IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       coalesce(l.n, 0) AS old_rows, coalesce(d.n, 0) AS new_rows,
       l.services::DOUBLE AS old_services, d.services::DOUBLE AS new_services,
       l.payment::DOUBLE AS old_payment, d.payment::DOUBLE AS new_payment
FROM loaded l
FULL JOIN delivered d ON l.rndrng_npi = d.rndrng_npi AND l.hcpcs_cd = d.hcpcs_cd
                     AND l.place_of_srvc IS NOT DISTINCT FROM d.place_of_srvc
WHERE l.n IS DISTINCT FROM d.n OR l.services IS DISTINCT FROM d.services
   OR l.payment IS DISTINCT FROM d.payment
