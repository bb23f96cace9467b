-- uses: stg_procedures
SELECT DISTINCT ON (hcpcs_code)
       hcpcs_code, hcpcs_description, drug_indicator,
       if(hcpcs_code GLOB '[0-9]*', 'Level I (CPT)', 'Level II (HCPCS)') AS hcpcs_level,
       coalesce(category.label, 'Other') AS hcpcs_category,
       data_year AS source_data_year, _loaded_at
FROM stg_procedures
LEFT JOIN (
    -- Procedure categories by the range in which the start of a code lies.
    VALUES ('A', 'A', 'Transportation & Medical Supplies'),
           ('B', 'B', 'Enteral & Parenteral Therapy'),
           ('C', 'C', 'Hospital Outpatient PPS'),
           ('D', 'D', 'Dental Procedures'),
           ('E', 'E', 'Durable Medical Equipment'),
           ('G', 'G', 'Professional Services (Temporary)'),
           ('H', 'H', 'Behavioral Health & Substance Use'),
           ('J', 'J', 'Drugs & Biologics (Injectable)'),
           ('K', 'K', 'DME (SADMERC Temporary)'),
           ('L', 'L', 'Orthotics & Prosthetics'),
           ('M', 'M', 'Medical Services'),
           ('P', 'P', 'Pathology & Laboratory'),
           ('Q', 'Q', 'Temporary Codes'),
           ('R', 'R', 'Diagnostic Radiology'),
           ('S', 'S', 'Temporary National Codes'),
           ('T', 'T', 'Medicaid State Codes'),
           ('V', 'V', 'Vision, Hearing & Speech'),
           ('00', '09', 'Anesthesia'),
           ('10', '69', 'Surgery'),
           ('70', '79', 'Radiology'),
           ('80', '89', 'Pathology & Lab (CPT)'),
           ('90', '99', 'Evaluation, Management & Other')
) category (low, high, label) ON left(hcpcs_code, length(low)) BETWEEN low AND high
ORDER BY hcpcs_code, data_year DESC, _source_load_date DESC
