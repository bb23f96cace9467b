-- uses: current_claims AS raw_claims, fct_claims
FROM fct_claims
