-- uses: claim_entries, dim_providers
SELECT claim.data_year, state_abbr, sum(copies)::BIGINT AS claim_rows,
       coalesce(sum(claim.tot_srvcs * copies), 0)::DOUBLE AS total_services,
       coalesce(sum(claim.tot_srvcs::DECIMAL(20, 2) * claim.avg_mdcr_pymt_amt * copies), 0)::DOUBLE
           AS total_payment
FROM claim_entries
LEFT JOIN dim_providers ON provider_npi = claim.rndrng_npi
GROUP BY 1, 2
HAVING claim_rows > 0
