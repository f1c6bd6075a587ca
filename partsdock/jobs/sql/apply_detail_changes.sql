SELECT vendor, sku, sheet, cells[2] AS entry_name, coalesce(cells[3], '') AS entry_value, submission_id
FROM stored_details
WHERE sheet IN ('Descriptions', 'Extended_Info', 'Attributes') AND coalesce(cells[1], '') IN ('A', 'M', 'D', '')
  AND entry_name <> ''
QUALIFY row_number() OVER (PARTITION BY vendor, sku, sheet, entry_name ORDER BY submission_id DESC, pos DESC) = 1
    AND cells[1] IS DISTINCT FROM 'D'
