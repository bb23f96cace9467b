-- uses: sound_claims AS raw_claims, sound_providers AS raw_providers, sound_procedures AS raw_procedures, star_schema_build, model_test_run
FROM star_schema_build JOIN model_test_run USING (model)
