-- uses: claim_versions
SELECT * EXCLUDE (version) FROM claim_versions WHERE version = 'now'
