-- uses: reported_claim_versions
SELECT * EXCLUDE (version) FROM reported_claim_versions WHERE version = 'yesterday'
