SELECT
    count(units_sold) FILTER (edi = 'sftp_xml') AS xml_sales,
    count(units_sold) FILTER (edi IS DISTINCT FROM 'sftp_xml') AS other_sales,
    median(units_sold) FILTER (edi = 'sftp_xml') AS xml_median,
    median(units_sold) FILTER (edi IS DISTINCT FROM 'sftp_xml') AS other_median,
    xml_median / nullif(other_median, 0) AS ratio
FROM parsed_sales
LEFT JOIN product_formats USING (product_id)
