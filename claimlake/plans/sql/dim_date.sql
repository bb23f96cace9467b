-- uses: calendar_years
SELECT date_day, year(date_day)::INT AS year, quarter(date_day)::INT AS quarter_of_year,
       format('Q{}', quarter_of_year) AS quarter_label, month(date_day)::INT AS month_of_year,
       strftime(date_day, '%B') AS month_name, strftime(date_day, '%b') AS month_name_short,
       strftime(date_day, '%Y-%m') AS year_month, strftime(date_day, '%V')::INT AS week_of_year,
       strftime(date_day, '%d')::INT AS day_of_month, strftime(date_day, '%j')::INT AS day_of_year,
       isodow(date_day)::INT AS day_of_week_iso, strftime(date_day, '%a') AS day_name,
       day_name LIKE 'S%' AS is_weekend, year + quarter_of_year // 4 AS fiscal_year,
       quarter_of_year % 4 + 1 AS fiscal_quarter
FROM (
    SELECT unnest(range(make_date(first_year, 1, 1), make_date(last_year + 1, 1, 1),
                        INTERVAL 1 DAY))::DATE AS date_day
    FROM calendar_years
)
