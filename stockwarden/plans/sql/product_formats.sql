-- The format, in lower case, in which each product's supplier sends its data.
SELECT product_id, lower(edi_format) AS edi FROM dim_product JOIN dim_supplier USING (supplier_id)
