SELECT label, column_name AS measure,
       count(number) AS present,
       count(*) - count(number) AS missing,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean_value,
       stddev_samp(number) AS std_dev
FROM plot_values
WHERE label IS NOT NULL AND field_no < 10
GROUP BY label, column_name
