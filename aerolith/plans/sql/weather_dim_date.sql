-- Every local date in Silver and in the stored facts, Monday-first, ISO week.
SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    d AS full_date,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name,
    CAST(day(d) AS INTEGER) AS day,
    dayname(d) AS day_name,
    CAST(isodow(d) AS INTEGER) AS day_of_week,
    CAST(week(d) AS INTEGER) AS week_of_year
FROM (
    SELECT DISTINCT CAST(timestamp AS DATE) AS d FROM weather_silver_measures
    UNION
    SELECT DISTINCT CAST(timestamp AS DATE) FROM hourly_facts
) AS dates
WHERE d IS NOT NULL
