FROM raw_providers
WHERE rndrng_npi IS NOT NULL AND rndrng_prvdr_type IS NOT NULL AND data_year IS NOT NULL
  AND rndrng_prvdr_ent_cd IN ('I', 'O')
  AND coalesce(rndrng_prvdr_mdcr_prtcptg_ind, 'Y') IN ('Y', 'N')
