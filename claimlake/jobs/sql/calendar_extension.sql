-- uses: loaded_calendar_years AS calendar_years, dim_date
FROM dim_date
