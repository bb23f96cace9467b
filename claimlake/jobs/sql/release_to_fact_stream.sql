-- uses: reloaded_claims AS raw_claims, reloaded_providers AS raw_providers, fct_claims
FROM fct_claims
