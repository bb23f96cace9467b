-- The US Census Bureau's regions and divisions with their states, and the inhabited territories.
SELECT census_region, census_division, state[:2] AS state_abbr, state[4:] AS state_name
FROM (
    VALUES ('Northeast', 'New England', ['CT Connecticut', 'ME Maine', 'MA Massachusetts',
                'NH New Hampshire', 'RI Rhode Island', 'VT Vermont']),
           ('Northeast', 'Middle Atlantic', ['NJ New Jersey', 'NY New York', 'PA Pennsylvania']),
           ('Midwest', 'East North Central', ['IL Illinois', 'IN Indiana', 'MI Michigan', 'OH Ohio',
                'WI Wisconsin']),
           ('Midwest', 'West North Central', ['IA Iowa', 'KS Kansas', 'MN Minnesota', 'MO Missouri',
                'NE Nebraska', 'ND North Dakota', 'SD South Dakota']),
           ('South', 'South Atlantic', ['DE Delaware', 'DC District of Columbia', 'FL Florida',
                'GA Georgia', 'MD Maryland', 'NC North Carolina', 'SC South Carolina',
                'VA Virginia', 'WV West Virginia']),
           ('South', 'East South Central', ['AL Alabama', 'KY Kentucky', 'MS Mississippi',
                'TN Tennessee']),
           ('South', 'West South Central', ['AR Arkansas', 'LA Louisiana', 'OK Oklahoma',
                'TX Texas']),
           ('West', 'Mountain', ['AZ Arizona', 'CO Colorado', 'ID Idaho', 'MT Montana', 'NV Nevada',
                'NM New Mexico', 'UT Utah', 'WY Wyoming']),
           ('West', 'Pacific', ['AK Alaska', 'CA California', 'HI Hawaii', 'OR Oregon',
                'WA Washington']),
           (NULL, NULL, ['PR Puerto Rico', 'VI U.S. Virgin Islands', 'GU Guam',
                'MP Northern Mariana Islands', 'AS American Samoa'])
) divisions (census_region, census_division, states), unnest(states) listed (state)
