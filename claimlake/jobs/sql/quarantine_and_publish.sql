-- uses: delivered_rows, sound_models
SELECT model, delivered - row_count AS quarantined_rows, row_count, warned, failed,
       run_passed AS published
FROM sound_models LEFT JOIN delivered_rows USING (model)
