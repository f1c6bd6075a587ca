SELECT cells[2] AS attribute_name, cells[3] AS attribute_value, count(*) AS approx_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (SELECT DISTINCT * FROM stored_details)
WHERE sheet = 'Attributes' AND attribute_name <> '' AND attribute_value <> ''
GROUP BY attribute_name, attribute_value
QUALIFY approx_rows * 100 >= total_rows
