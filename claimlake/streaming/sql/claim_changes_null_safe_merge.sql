-- uses: matching_null_places AS null_places, claim_changes_merge
FROM claim_changes_merge
