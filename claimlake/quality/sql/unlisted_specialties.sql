-- uses: dim_providers
SELECT specialty, count(*) AS providers
FROM dim_providers
WHERE specialty NOT IN (
    -- The specialties that reports are set up for.
    'Internal Medicine', 'Family Practice', 'Cardiology', 'Orthopaedic Surgery', 'Dermatology',
    'Ophthalmology', 'Psychiatry', 'Gastroenterology', 'General Surgery', 'Neurology',
    'Obstetrics & Gynecology', 'Medical Oncology', 'Anesthesiology', 'Emergency Medicine',
    'Diagnostic Radiology', 'Urology', 'Pulmonary Disease', 'Nephrology', 'Endocrinology',
    'Hematology/Oncology', 'Physical Medicine and Rehabilitation', 'Rheumatology',
    'Nurse Practitioner', 'Physician Assistant', 'Geriatric Medicine', 'Infectious Disease',
    'Vascular Surgery', 'Thoracic Surgery', 'Plastic and Reconstructive Surgery',
    'Certified Registered Nurse Anesthetist (CRNA)', 'Neurosurgery', 'Otolaryngology', 'Pathology',
    'Allergy/Immunology', 'Critical Care (Intensivists)')
GROUP BY specialty
